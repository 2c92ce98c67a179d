-- uses: clean_shipments
WITH levels AS (
    SELECT *, (row_number() OVER (ORDER BY field, level) - 1)::INT AS position
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS field, unnest([carrier, origin_port, dest_port]) AS level
        FROM clean_shipments
    )
    WHERE level IS NOT NULL
)
SELECT record_id, [p FOR p IN [c.position, o.position, d.position] IF p IS NOT NULL] AS ones,
    (SELECT count(*) FROM levels)::INT AS width, holiday, (origin_service = 'CFS' IS TRUE)::INT AS consolidation, cap,
    (quarter(etd) = 1 IS TRUE)::INT AS q1, (quarter(etd) = 2 IS TRUE)::INT AS q2, (quarter(etd) = 3 IS TRUE)::INT AS q3,
    greatest(etd - atd, 0)::INT AS po_miss, greatest(eta - ata, 0)::INT AS pd_miss, y_depart AS y
FROM clean_shipments
LEFT JOIN levels c ON c.field = 1 AND c.level = carrier
LEFT JOIN levels o ON o.field = 2 AND o.level = origin_port
LEFT JOIN levels d ON d.field = 3 AND d.level = dest_port
WHERE y_depart IS NOT NULL AND cap IS NOT NULL AND etd - atd IS NOT NULL AND eta - ata IS NOT NULL
