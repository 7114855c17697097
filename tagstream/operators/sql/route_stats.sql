-- Per topic: routed to a table when the whole name matches hashtag-stats-.*, and its distinct records.
SELECT topic, regexp_full_match(topic, 'hashtag-stats-.*') AS routed,
       CASE WHEN regexp_full_match(topic, 'hashtag-stats-.*') THEN topic END AS target_table,
       count(DISTINCT (topic_partition, topic_offset)) AS records
FROM stats_changelog GROUP BY topic
