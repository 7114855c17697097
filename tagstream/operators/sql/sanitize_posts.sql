-- Mask as the language-filter job: the last listed token's exact spelling is replaced everywhere.
WITH words AS (SELECT list(DISTINCT word) AS w FROM word_list WHERE regexp_matches(word, '^[a-z0-9_]+$'))
SELECT seq, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, id, lang, CASE WHEN len(list_filter(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda x: list_contains(words.w, lower(x)))) = 0 THEN text ELSE replace(text, list_filter(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda x: list_contains(words.w, lower(x)))[-1], '****') END AS text, created_at, hashtags, mentions, urls FROM posts, words
