-- uses: looked_up
SELECT * FROM (
    SELECT record_id, pod_mean, pod_std, poo_mean, poo_std, poo_late, poo_latest, quarter_z, schedule, is_cfs, holiday,
        unload, y_receive AS y
    FROM looked_up
    WHERE milestone = 'received' AND etd IS NOT NULL AND y_receive > 20 AND y_receive < 70
)
WHERE COLUMNS(*) IS NOT NULL
