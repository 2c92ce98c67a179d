-- uses: request_features, features_booked, features_received, features_gate_in, features_depart
WITH used AS (
    SELECT 'booked' AS milestone, column_name AS feature FROM (DESCRIBE FROM features_booked)
    UNION ALL SELECT 'received', column_name FROM (DESCRIBE FROM features_received)
    UNION ALL SELECT 'gate_in', column_name FROM (DESCRIBE FROM features_gate_in)
    UNION ALL SELECT 'depart', column_name FROM (DESCRIBE FROM features_depart)
), cells AS (
    SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY request_id) AS gaps
    FROM (
        FROM request_features
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (request_id, milestone, scorable))))
    ) JOIN used USING (milestone, feature)
)
SELECT milestone, feature, count(*) AS requests, count(*) - count(value) AS lacking,
    count(*) FILTER (value IS NULL AND gaps = 1) AS only_gap
FROM cells
GROUP BY ALL
