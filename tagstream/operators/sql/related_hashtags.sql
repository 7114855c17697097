-- For each lower-case tag, the five tags with the largest share of common posts.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, p.ingest_ts, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
), uses AS (SELECT tag, count(*) AS n FROM pairs GROUP BY tag),
both_tags AS (
  SELECT a.tag, b.tag AS related_tag, count(*) AS posts
  FROM pairs a JOIN pairs b ON a.seq = b.seq AND a.tag <> b.tag GROUP BY a.tag, b.tag
), scored AS (
  SELECT t.tag, related_tag, posts, posts / (a.n + b.n - posts) AS similarity
  FROM both_tags t JOIN uses a ON a.tag = t.tag JOIN uses b ON b.tag = t.related_tag
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related_tag) AS INT) AS rank, related_tag, posts, similarity
FROM scored QUALIFY rank <= 5
