-- uses: looked_up
SELECT * FROM (
    SELECT record_id, quarter_z, pod_mean, pod_std, mean_all_departed, cap, late_departure, schedule,
        unload, y_depart AS y
    FROM looked_up
    WHERE milestone = 'depart' AND y_depart > 10 AND y_depart < 40
)
WHERE COLUMNS(*) IS NOT NULL
