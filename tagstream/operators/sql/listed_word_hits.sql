-- Tokens whose lower-case form is a listed word.
WITH t AS (SELECT seq, regexp_extract_all(text, '[A-Za-z0-9_]+') AS toks FROM posts),
tok AS (SELECT seq, CAST(i AS INTEGER) AS position, toks[i] AS token FROM t, range(1, len(toks) + 1) AS r(i))
SELECT seq, position, token, lower(token) AS word FROM tok
WHERE lower(token) IN (SELECT word FROM word_list WHERE word <> '')
