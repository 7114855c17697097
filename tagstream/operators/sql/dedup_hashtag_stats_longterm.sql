-- All-time statistics over the first delivery (smallest seq) of each post id.
WITH firsts AS (SELECT * FROM posts WHERE seq IN (SELECT min(seq) FROM posts GROUP BY id)),
pairs AS (SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, p.created_at FROM firsts p, unnest(p.hashtags) AS h(tag))
SELECT tag, count(*) AS count, arg_max(created_at, seq) AS last_tweet_time FROM pairs GROUP BY tag
