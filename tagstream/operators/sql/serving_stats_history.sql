-- Every span of time in which a serving row showed the same values.
WITH records AS (
  SELECT topic AS table_name, tag, record_ts AS since, (topic_offset, topic_partition) AS place,
         struct_pack(count := count, last_tweet_time := last_tweet_time, top_lang := top_lang) AS r
  FROM stats_changelog WHERE regexp_full_match(topic, 'hashtag-stats-.*') AND tag IS NOT NULL
), shown AS (
  SELECT m.table_name, m.tag, m.since, arg_max(r.r, r.place) AS r
  FROM (SELECT DISTINCT table_name, tag, since FROM records) m
  JOIN records r ON r.table_name = m.table_name AND r.tag = m.tag AND r.since <= m.since GROUP BY ALL
  UNION ALL
  SELECT table_name, tag, NULL, struct_pack(count := count, last_tweet_time := last_tweet_time, top_lang := CAST(NULL AS VARCHAR)) FROM serving_stats
), changes AS (
  SELECT * FROM shown QUALIFY r IS DISTINCT FROM lag(r) OVER (PARTITION BY table_name, tag ORDER BY since NULLS FIRST)
)
SELECT table_name, tag, CAST(row_number() OVER w AS INT) AS version, since AS valid_from, lead(since) OVER w AS valid_to, r.count, r.last_tweet_time, r.top_lang
FROM changes WINDOW w AS (PARTITION BY table_name, tag ORDER BY since NULLS FIRST)
