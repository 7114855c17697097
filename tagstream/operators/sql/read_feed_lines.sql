-- Distinct feed lines with their dense arrival rank by (landed_at, file_name, line_no).
WITH d AS (SELECT DISTINCT file_name, line_no, epoch_us(landed_at) AS landed_us, value FROM feed_lines)
SELECT file_name, line_no, make_timestamp(landed_us) AS landed_at, value,
       row_number() OVER (ORDER BY landed_us, file_name, line_no) AS arrival
FROM d
