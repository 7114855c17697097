-- Posts seen by 2025-06-02T12:00:30Z whose creation time is later than five minutes before it.
WITH parsed AS (SELECT seq, epoch_us(ingest_ts) AS ingest_us, CASE WHEN regexp_matches(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$') THEN epoch_us(try_strptime(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 1) || 'T' || regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 2) || ':' || coalesce(nullif(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 3), ''), '00') || '.' || rpad(substr(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 4), 1, 6), 6, '0') || CASE WHEN regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) = 'Z' THEN '+00:00' ELSE regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) END, '%Y-%m-%dT%H:%M:%S.%f%z')) END AS created_us FROM posts)
SELECT seq, make_timestamp(ingest_us) AS ingest_ts, make_timestamp(created_us) AS created_ts
FROM parsed WHERE ingest_us <= 1748865630000000 AND created_us > 1748865630000000 - 5 * 60000000
