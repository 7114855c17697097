-- The recent table after the whole stream: per tag, the running count in the current window of its
-- last published update, each post's clock being its own ingest_ts.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, epoch_us(p.ingest_ts) AS ingest_us, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
),
adm AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_matches(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$') THEN epoch_us(try_strptime(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 1) || 'T' || regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 2) || ':' || coalesce(nullif(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 3), ''), '00') || '.' || rpad(substr(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 4), 1, 6), 6, '0') || CASE WHEN regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) = 'Z' THEN '+00:00' ELSE regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$', 5) END, '%Y-%m-%dT%H:%M:%S.%f%z')) END AS created_us FROM pairs) WHERE created_us > ingest_us - 5 * 60000000
),
pub AS (
  SELECT tag, max(seq) AS p_seq FROM adm WHERE ingest_us % 60000000 <> 0 GROUP BY tag
),
last AS (
  SELECT a.tag, a.seq, a.ingest_us, a.created_at,
         (a.ingest_us // 60000000) * 60000000 - 4 * 60000000 AS w_start, (a.ingest_us // 60000000) * 60000000 + 60000000 AS w_end
  FROM adm a JOIN pub ON a.tag = pub.tag AND a.seq = pub.p_seq
),
live AS (
  SELECT l.tag, count(*) AS count, any_value(l.created_at) AS last_tweet_time, any_value(l.ingest_us) AS updated_us
  FROM last l JOIN adm b ON b.tag = l.tag AND b.seq <= l.seq AND b.ingest_us >= l.w_start AND b.ingest_us < l.w_end
  GROUP BY l.tag
)
SELECT tag, count, last_tweet_time FROM live
