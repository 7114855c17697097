-- All-time statistics per lower-case mentioned account.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(m.u, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS username, p.created_at FROM posts p, unnest(p.mentions) AS m(u)
)
SELECT username, count(*) AS count, arg_max(created_at, seq) AS last_tweet_time
FROM pairs GROUP BY username
