-- Tags whose served all-time statistics differ from a recount of the posts.
WITH served AS (SELECT * FROM (
WITH upd AS (
  SELECT topic AS table_name, tag,
         arg_max(struct_pack(count := count, last_tweet_time := last_tweet_time, top_lang := top_lang),
                 (topic_offset, topic_partition)) AS r
  FROM stats_changelog WHERE regexp_full_match(topic, 'hashtag-stats-.*') AND tag IS NOT NULL
  GROUP BY topic, tag
)
SELECT table_name, tag, count, last_tweet_time, CAST(NULL AS VARCHAR) AS top_lang FROM serving_stats s
WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.table_name = s.table_name AND u.tag = s.tag)
UNION ALL
SELECT table_name, tag, r.count, r.last_tweet_time, r.top_lang FROM upd
) WHERE table_name = 'hashtag-stats-longterm'),
pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, p.ingest_ts, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
), recount AS (SELECT tag, count(*) AS count, arg_max(created_at, seq) AS last_tweet_time FROM pairs GROUP BY tag)
SELECT coalesce(s.tag, r.tag) AS tag,
       CASE WHEN s.tag IS NULL THEN 'missing' WHEN r.tag IS NULL THEN 'extra'
            WHEN s.count IS DISTINCT FROM r.count THEN 'count' ELSE 'time' END AS problem,
       s.count AS served_count, r.count AS post_count, s.last_tweet_time AS served_time, r.last_tweet_time AS post_time
FROM served s FULL JOIN recount r ON s.tag = r.tag
WHERE s.tag IS NULL OR r.tag IS NULL OR s.count IS DISTINCT FROM r.count OR s.last_tweet_time IS DISTINCT FROM r.last_tweet_time
