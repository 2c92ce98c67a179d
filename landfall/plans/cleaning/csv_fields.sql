-- Every line of csv_lines with its fields as written; null if it is empty or its quotes are misplaced.
WITH decoded AS (
    SELECT *, [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')] AS characters,
        ',' || array_to_string(characters, '') AS line
    FROM csv_lines
)
SELECT file_id, line_no, folder,
    CASE WHEN len(characters) > 0 AND regexp_full_match(line, '(,("([^"]|"")*"|[^",]*))+') THEN [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line, ',((?:"[^"]*"|[^,])*)', 1)
    ] END AS fields
FROM decoded
