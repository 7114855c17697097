-- Column layout of each serving table after table creation and column evolution.
WITH t AS (
  SELECT DISTINCT table_name FROM serving_stats
  UNION SELECT DISTINCT topic FROM stats_changelog WHERE regexp_full_match(topic, 'hashtag-stats-.*')
),
c AS (SELECT * FROM (VALUES ('tag', 1, 'string'), ('count', 2, 'bigint'), ('last_tweet_time', 3, 'string'),
                            ('top_lang', 4, 'string')) AS v(column_name, position, data_type))
SELECT t.table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type FROM t, c
