-- All-time statistics per lower-case hashtag: posts carrying it, and created_at of the largest seq.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
)
SELECT tag, count(*) AS count, arg_max(created_at, seq) AS last_tweet_time
FROM pairs GROUP BY tag
