-- Per listed word: hits, posts with a hit and their languages.
WITH t AS (SELECT seq, lang, regexp_extract_all(text, '[A-Za-z0-9_]+') AS toks FROM posts),
tok AS (SELECT seq, lang, toks[i] AS token FROM t, range(1, len(toks) + 1) AS r(i))
SELECT lower(token) AS word, count(*) AS occurrences, count(DISTINCT seq) AS posts, count(DISTINCT lang) AS langs
FROM tok WHERE lower(token) IN (SELECT word FROM word_list WHERE word <> '') GROUP BY lower(token)
