-- Posts carrying each unordered pair of different lower-case tags.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM pairs a JOIN pairs b ON a.seq = b.seq AND a.tag < b.tag GROUP BY a.tag, b.tag
