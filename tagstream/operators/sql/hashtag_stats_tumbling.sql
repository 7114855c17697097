-- Statistics per tag in fixed 5-minute windows on multiples of five minutes, by ingest_ts.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
)
SELECT make_timestamp((ingest_us // (5 * 60000000)) * (5 * 60000000)) AS window_start,
       make_timestamp((ingest_us // (5 * 60000000)) * (5 * 60000000) + 5 * 60000000) AS window_end,
       tag, count(*) AS count, arg_max(created_at, seq) AS last_tweet_time
FROM pairs GROUP BY ingest_us // (5 * 60000000), tag
