-- uses: features_booked, features_received, features_gate_in, features_depart
SELECT *, max(unload) OVER (PARTITION BY milestone) - 365 AS cutoff,
    CASE WHEN unload < cutoff THEN 'train' ELSE 'test' END AS part
FROM (
    SELECT 'booked' AS milestone, record_id, unload, y FROM features_booked
    UNION ALL SELECT 'received', record_id, unload, y FROM features_received
    UNION ALL SELECT 'gate_in', record_id, unload, y FROM features_gate_in
    UNION ALL SELECT 'depart', record_id, unload, y FROM features_depart
)
