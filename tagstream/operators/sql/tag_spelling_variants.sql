-- Posts per (lower-case tag, verbatim spelling).
WITH s AS (SELECT DISTINCT p.seq, h.spelling FROM posts p, unnest(p.hashtags) AS h(spelling))
SELECT lower(replace(regexp_replace(spelling, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, spelling, count(*) AS posts FROM s GROUP BY spelling
