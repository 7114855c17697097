-- Recent statistics at 2025-06-02T12:00:30Z: recent posts in the window [11:56, 12:01).
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
),
timed AS (SELECT *, CASE WHEN regexp_matches(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$') THEN epoch_us(try_strptime(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 1) || 'T' || regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 2) || ':' || coalesce(nullif(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 3), ''), '00') || '.' || rpad(substr(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 4), 1, 6), 6, '0') || CASE WHEN regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) = 'Z' THEN '+00:00' ELSE regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) END, '%Y-%m-%dT%H:%M:%S.%f%z')) END AS created_us FROM pairs)
SELECT tag, count(*) AS count, arg_max(created_at, seq) AS last_tweet_time
FROM timed
WHERE ingest_us <= 1748865630000000 AND created_us > 1748865630000000 - 5 * 60000000
  AND ingest_us >= 1748865360000000 AND ingest_us < 1748865660000000
GROUP BY tag
