-- The serving tables after applying the routed statistics changelog by (table, tag), last offset wins.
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
