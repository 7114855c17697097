-- Tags grouped by links, in either direction and over any number of steps, to the tag with the largest share of common posts.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, p.ingest_ts, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
), uses AS (SELECT tag, count(*) AS n FROM pairs GROUP BY tag),
both_tags AS (
  SELECT a.tag, b.tag AS related_tag, count(*) AS posts
  FROM pairs a JOIN pairs b ON a.seq = b.seq AND a.tag <> b.tag GROUP BY a.tag, b.tag
), scored AS (
  SELECT t.tag, related_tag, posts, posts / (a.n + b.n - posts) AS similarity
  FROM both_tags t JOIN uses a ON a.tag = t.tag JOIN uses b ON b.tag = t.related_tag
), closest AS (
  SELECT tag, related_tag FROM scored QUALIFY row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related_tag) = 1
), links AS (SELECT tag, related_tag FROM closest UNION SELECT related_tag, tag FROM closest),
reached AS (
  SELECT tag, tag AS other FROM uses UNION SELECT r.tag, l.related_tag FROM reached r JOIN links l ON l.tag = r.other
), topics AS (
  SELECT r.tag, arg_min(r.other, (-u.n, r.other)) AS topic, count(*) AS topic_tags
  FROM reached r JOIN uses u ON u.tag = r.other GROUP BY r.tag
)
SELECT tag, topic, topic_tags, topic_posts
FROM topics JOIN (SELECT topic, count(DISTINCT seq) AS topic_posts FROM pairs JOIN topics USING (tag) GROUP BY topic) USING (topic)
