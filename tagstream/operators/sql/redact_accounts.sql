-- Posts with every account name after an @, and every mention, replaced by user.
SELECT seq, ingest_ts, id, lang, regexp_replace(text, '@[A-Za-z0-9_]+', '@user', 'g') AS text, created_at, hashtags,
       list_transform(mentions, lambda m: 'user') AS mentions, urls
FROM posts
