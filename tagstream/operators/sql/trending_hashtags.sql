-- Tags whose use in 2025-06-02 23:00-24:00 most exceeds their hourly rate over the rest of the day.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
),
c AS (
  SELECT tag,
         count(*) FILTER (WHERE ingest_us >= 1748905200000000 AND ingest_us < 1748908800000000) AS recent,
         count(*) FILTER (WHERE ingest_us >= 1748822400000000 AND ingest_us < 1748905200000000) AS base
  FROM pairs GROUP BY tag
),
s AS (SELECT tag, recent, base, recent / (base / 23.0 + 1.0) AS score FROM c WHERE recent >= 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, tag) AS INTEGER) AS rank, tag, recent, base, score
FROM s ORDER BY score DESC, tag LIMIT 20
