-- Mask every listed whole token.
WITH words AS (SELECT list(DISTINCT word) AS w FROM word_list WHERE regexp_matches(word, '^[a-z0-9_]+$'))
SELECT seq, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, id, lang, array_to_string(list_transform(regexp_extract_all(text, '[A-Za-z0-9_]+|[^A-Za-z0-9_]+'), lambda r: CASE WHEN list_contains(words.w, lower(r)) THEN '****' ELSE r END), '') AS text, created_at, hashtags, mentions, urls FROM posts, words
