-- Latest record per (topic, key) by offset, without keys whose latest record is a tombstone.
WITH l AS (
  SELECT topic, key, arg_max(struct_pack(topic_partition := topic_partition, topic_offset := topic_offset,
         record_ts := epoch_us(record_ts), tag := tag, count := count, last_tweet_time := last_tweet_time,
         top_lang := top_lang), (topic_offset, topic_partition)) AS r
  FROM stats_changelog GROUP BY topic, key
)
SELECT topic, key, r.topic_partition, r.topic_offset, make_timestamp(r.record_ts) AS record_ts, r.tag, r.count,
       r.last_tweet_time, r.top_lang
FROM l WHERE r.tag IS NOT NULL
