-- uses: split_lines
WITH outcomes AS (
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN line = '' THEN 'empty_line'
        WHEN NOT well_formed THEN 'misplaced_quote'
        WHEN len(f) != 42 THEN 'wrong_field_count'
        ELSE 'accepted'
    END AS outcome
    FROM split_lines
)
SELECT file_id, batch, file_name, count(*) FILTER (outcome != 'header') AS lines,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'empty_line') AS empty_line,
    count(*) FILTER (outcome = 'wrong_field_count') AS wrong_field_count,
    count(*) FILTER (outcome = 'misplaced_quote') AS misplaced_quote,
    min(line_no) FILTER (outcome NOT IN ('header', 'accepted')) AS first_bad_line
FROM outcomes
GROUP BY ALL
