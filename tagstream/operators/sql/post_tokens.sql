-- Every maximal run of ASCII letters, digits and _ in each post text, numbered from 1.
WITH t AS (SELECT seq, regexp_extract_all(text, '[A-Za-z0-9_]+') AS toks FROM posts)
SELECT seq, CAST(i AS INTEGER) AS position, toks[i] AS token FROM t, range(1, len(toks) + 1) AS r(i)
