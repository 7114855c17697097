-- Posts, tag uses, languages and ids per UTC minute of ingest_ts.
SELECT make_timestamp((epoch_us(ingest_ts) // 60000000) * 60000000) AS minute, count(*) AS posts,
       sum(len(list_distinct(list_transform(hashtags, lambda x: lower(replace(regexp_replace(x, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')))))) AS tag_uses,
       count(DISTINCT lang) AS langs, count(DISTINCT id) AS ids
FROM posts GROUP BY epoch_us(ingest_ts) // 60000000
