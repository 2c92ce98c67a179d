-- uses: looked_up
SELECT request_id, milestone, pod_mean, pod_std,
    CASE WHEN milestone != 'depart' THEN poo_mean END AS poo_mean,
    CASE WHEN milestone != 'depart' THEN poo_std END AS poo_std,
    CASE WHEN milestone = 'booked' THEN route_mean END AS route_mean,
    CASE WHEN milestone != 'booked' THEN schedule END AS schedule,
    CASE WHEN milestone = 'depart' THEN mean_all_departed END AS mean_all_departed,
    quarter_z,
    CASE WHEN milestone = 'depart' THEN cap END AS cap,
    CASE WHEN milestone != 'depart' THEN is_cfs END AS is_cfs,
    CASE WHEN milestone != 'depart' THEN holiday END AS holiday,
    CASE WHEN milestone = 'booked' THEN etp END AS etp,
    CASE WHEN milestone = 'received' THEN poo_late END AS poo_late,
    CASE WHEN milestone = 'received' THEN poo_latest END AS poo_latest,
    CASE WHEN milestone = 'depart' THEN late_departure END AS late_departure,
    pod_mean + pod_std + quarter_z + CASE milestone
        WHEN 'booked' THEN poo_mean + poo_std + route_mean + etp
        WHEN 'depart' THEN mean_all_departed + cap + schedule
        ELSE poo_mean + poo_std + schedule
    END IS NOT NULL AS scorable
FROM looked_up
WHERE request_id IS NOT NULL
