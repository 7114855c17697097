-- The ten tags used by the most posts; ties by tag.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
),
c AS (SELECT tag, count(*) AS count FROM pairs GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY count DESC, tag) AS INTEGER) AS rank, tag, count
FROM c ORDER BY count DESC, tag LIMIT 10
