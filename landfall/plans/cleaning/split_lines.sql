-- Every delivered line: whether its quotes are in order, and its fields after any index column.
WITH decoded AS (
    -- In Latin-1 every byte is the code point of its character.
    SELECT *, [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')] AS characters,
        coalesce(array_to_string(characters, ''), '') AS line
    FROM extract_lines
), split AS (
    SELECT *, regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') AS well_formed,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1)
        ] AS fields
    FROM decoded
)
SELECT own.*, [
    nullif(nullif(field, ''), 'NA')
    FOR field IN CASE WHEN header.fields[1] IN ('', 'Unnamed: 0') THEN own.fields[2:] ELSE own.fields END
] AS f
FROM split own LEFT JOIN split header ON header.file_id = own.file_id AND header.line_no = 1
