-- Per language: posts, posts changed by each mask mode, and posts where the two modes differ.
WITH words AS (SELECT list(DISTINCT word) AS w FROM word_list WHERE regexp_matches(word, '^[a-z0-9_]+$')),
m AS (SELECT lang, text, CASE WHEN len(list_filter(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda x: list_contains(words.w, lower(x)))) = 0 THEN text ELSE replace(text, list_filter(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda x: list_contains(words.w, lower(x)))[-1], '****') END AS m_last, array_to_string(list_transform(regexp_extract_all(text, '[A-Za-z0-9_]+|[^A-Za-z0-9_]+'), lambda r: CASE WHEN list_contains(words.w, lower(r)) THEN '****' ELSE r END), '') AS m_all FROM posts, words)
SELECT lang, count(*) AS posts, count(*) FILTER (WHERE text <> m_last) AS changed_last,
       count(*) FILTER (WHERE text <> m_all) AS changed_all, count(*) FILTER (WHERE m_last <> m_all) AS differ
FROM m GROUP BY lang
