-- The first delivery of each post id, with the number of deliveries.
WITH d AS (SELECT id, min(seq) AS first_seq, count(*) AS deliveries FROM posts GROUP BY id)
SELECT p.seq, make_timestamp(epoch_us(p.ingest_ts)) AS ingest_ts, p.id, p.lang, p.text, p.created_at, p.hashtags, p.mentions, p.urls, d.deliveries
FROM posts p JOIN d ON p.seq = d.first_seq
