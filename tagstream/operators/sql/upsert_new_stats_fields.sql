-- The serving tables after two releases of long-term statistics, each with a new field.
WITH pairs AS (
  SELECT DISTINCT p.seq, lower(replace(regexp_replace(h.tag, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS tag, p.ingest_ts, p.created_at, p.lang
  FROM posts p, unnest(p.hashtags) AS h(tag)
), first AS (
  SELECT tag, count(*) AS count, arg_max(created_at, seq) AS last_tweet_time, count(DISTINCT lang) AS langs
  FROM pairs WHERE ingest_ts < TIMESTAMPTZ '2025-06-02 12:00:00+00' GROUP BY tag
), second AS (
  SELECT tag, count(*) AS count, arg_max(created_at, seq) AS last_tweet_time, count(DISTINCT lang) AS langs,
         arg_min(created_at, seq) AS first_tweet_time
  FROM pairs GROUP BY tag HAVING max(ingest_ts) >= TIMESTAMPTZ '2025-06-02 12:00:00+00'
), records AS (
  SELECT * FROM second
  UNION ALL
  SELECT *, NULL FROM first WHERE tag NOT IN (SELECT tag FROM second)
)
SELECT 'hashtag-stats-longterm' AS table_name, * FROM records
UNION ALL
SELECT table_name, tag, count, last_tweet_time, NULL, NULL FROM serving_stats
WHERE table_name <> 'hashtag-stats-longterm' OR tag NOT IN (SELECT tag FROM records)
