-- Tags whose first post (smallest seq) falls in each UTC hour of ingest_ts.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
),
f AS (SELECT tag, arg_min(ingest_us, seq) AS first_us FROM pairs GROUP BY tag)
SELECT make_timestamp((first_us // (3600000000)) * (3600000000)) AS hour, count(*) AS new_tags FROM f GROUP BY first_us // (3600000000)
