-- uses: looked_up
SELECT * FROM (
    SELECT record_id, pod_mean, pod_std, poo_mean, poo_std, quarter_z, schedule, is_cfs, holiday, unload, y_gate AS y
    FROM looked_up
    WHERE milestone = 'gate_in' AND etd IS NOT NULL AND y_gate > 10 AND y_gate < 100
)
WHERE COLUMNS(*) IS NOT NULL
