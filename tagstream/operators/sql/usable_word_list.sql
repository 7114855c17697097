-- List entries that can ever match a token, with their first line and number of lines.
SELECT word, min(line_no) AS first_line, count(*) AS lines FROM word_list
WHERE regexp_matches(word, '^[a-z0-9_]+$') GROUP BY word
