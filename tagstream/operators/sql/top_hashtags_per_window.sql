-- The three most used tags in each 5-minute tumbling window.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
),
c AS (SELECT ingest_us // (5 * 60000000) AS w, tag, count(*) AS count FROM pairs GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY count DESC, tag) AS rn FROM c)
SELECT make_timestamp(w * 5 * 60000000) AS window_start, CAST(rn AS INTEGER) AS rank, tag, count FROM r WHERE rn <= 3
