-- Each post's creation time read as an instant; null and not valid unless ISO-8601 with an offset.
WITH parsed AS (SELECT seq, created_at, CASE WHEN regexp_matches(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$') THEN epoch_us(try_strptime(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 1) || 'T' || regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 2) || ':' || coalesce(nullif(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 3), ''), '00') || '.' || rpad(substr(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 4), 1, 6), 6, '0') || CASE WHEN regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) = 'Z' THEN '+00:00' ELSE regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) END, '%Y-%m-%dT%H:%M:%S.%f%z')) END AS us FROM posts)
SELECT seq, created_at, make_timestamp(us) AS created_ts, us IS NOT NULL AS valid FROM parsed
