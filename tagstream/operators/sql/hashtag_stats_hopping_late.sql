-- Hopping statistics where a row counts in a window only while stream time < window start + 24 h.
WITH timed AS (
  SELECT seq, epoch_us(ingest_ts) AS ingest_us, created_at, hashtags,
         max(epoch_us(ingest_ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_us
  FROM posts
),
pairs AS (SELECT DISTINCT t.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, t.ingest_us, t.stream_us, t.created_at FROM timed t, unnest(t.hashtags) AS h(tag)),
win AS (
  SELECT (ingest_us // 60000000) * 60000000 - k * 60000000 AS ws, tag, seq, created_at, stream_us FROM pairs, range(0, 5) AS r(k)
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5 * 60000000) AS window_end, tag, count(*) AS count,
       arg_max(created_at, seq) AS last_tweet_time
FROM win WHERE stream_us < ws + 86400000000 GROUP BY ws, tag
