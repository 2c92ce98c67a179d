-- uses: looked_up
SELECT * FROM (
    SELECT record_id, pod_mean, pod_std, poo_mean, poo_std, route_mean, is_cfs, holiday, quarter_z, etp,
        unload, y_book AS y
    FROM looked_up
    WHERE milestone = 'booked' AND y_book > 20 AND y_book < 100
)
WHERE COLUMNS(*) IS NOT NULL
