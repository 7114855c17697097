-- Tagged posts whose creation time cannot be read, with their lower-case tags.
SELECT seq, id, created_at,
       list_filter(list_transform(hashtags, lambda x: lower(replace(regexp_replace(x, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇'))),
                   lambda x, i: list_position(list_transform(hashtags, lambda y: lower(replace(regexp_replace(y, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇'))), x) = i) AS tags
FROM posts
WHERE len(hashtags) > 0 AND (CASE WHEN regexp_matches(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$') THEN epoch_us(try_strptime(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 1) || 'T' || regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 2) || ':' || coalesce(nullif(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 3), ''), '00') || '.' || rpad(substr(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 4), 1, 6), 6, '0') || CASE WHEN regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) = 'Z' THEN '+00:00' ELSE regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) END, '%Y-%m-%dT%H:%M:%S.%f%z')) END) IS NULL
