-- uses: csv_fields
WITH columns AS (
    SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS name
    FROM csv_fields WHERE line_no = 1
), cells AS (
    SELECT columns.*, line_no, coalesce(len(fields) = width, false) AS is_sound,
        CASE WHEN is_sound THEN nullif(nullif(fields[position], ''), 'NA') END AS value
    FROM columns LEFT JOIN csv_fields lines ON lines.file_id = columns.file_id AND line_no > 1
), typed AS (
    SELECT *,
        CASE
            WHEN count(value) OVER own = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) OVER own THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) OVER own THEN 'double'
            ELSE 'string'
        END AS inferred_type,
        CASE WHEN inferred_type != 'string' THEN try_cast(value AS DOUBLE) END AS number
    FROM cells WINDOW own AS (PARTITION BY file_id, position)
)
SELECT file_id, position, name, count(line_no) FILTER (NOT is_sound) AS bad_lines, inferred_type,
    count(*) FILTER (is_sound) - count(value) AS missing, count(value) AS present,
    count(DISTINCT value) AS distinct_values, min(number) AS min_value, quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median, avg(number) AS mean, quantile_cont(number, 0.75) AS q3,
    max(number) AS max_value
FROM typed GROUP BY ALL
