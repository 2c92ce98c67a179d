-- uses: extract_values
WITH fields AS (
    SELECT column_name AS field
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, customer, batch, exported_at) FROM shipment_extracts)
)
SELECT field,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(batch) - count(value) AS missing, count(value) AS present, count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length
FROM fields LEFT JOIN extract_values USING (field)
GROUP BY ALL
