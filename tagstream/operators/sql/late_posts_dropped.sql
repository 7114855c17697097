-- Tagged posts dropped from at least one of their five windows for lateness.
WITH timed AS (
  SELECT seq, epoch_us(ingest_ts) AS ingest_us, created_at, hashtags,
         max(epoch_us(ingest_ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_us
  FROM posts
),
win AS (
  SELECT seq, ingest_us, stream_us, count(*) FILTER (WHERE stream_us >= (ingest_us // 60000000) * 60000000 - k * 60000000 + 86400000000) AS dropped
  FROM timed, range(0, 5) AS r(k) WHERE len(hashtags) > 0 GROUP BY seq, ingest_us, stream_us
)
SELECT seq, make_timestamp(ingest_us) AS ingest_ts, to_microseconds(stream_us - ingest_us) AS lag, CAST(dropped AS INTEGER) AS windows_dropped
FROM win WHERE dropped > 0
