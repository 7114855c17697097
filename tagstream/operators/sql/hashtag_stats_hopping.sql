-- Statistics per tag in every 5-minute window starting on each whole minute, by ingest_ts.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
),
win AS (
  SELECT (ingest_us // 60000000) * 60000000 - k * 60000000 AS ws, tag, seq, created_at
  FROM pairs, range(0, 5) AS r(k)
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5 * 60000000) AS window_end, tag, count(*) AS count,
       arg_max(created_at, seq) AS last_tweet_time
FROM win GROUP BY ws, tag
