WITH lanes AS (
    SELECT carrier, origin_port, dest_port, count(*) AS records, min(records) OVER () AS lo, max(records) OVER () AS hi
    FROM shipment_extracts
    WHERE COLUMNS(['carrier', 'origin_port', 'dest_port']) NOT IN ('', 'NA')
    GROUP BY carrier, origin_port, dest_port
)
SELECT * EXCLUDE (lo, hi),
    CASE WHEN hi = lo THEN 1 ELSE least(10 * (records - lo) // (hi - lo) + 1, 10) END::INT AS size_bin
FROM lanes
