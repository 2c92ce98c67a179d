-- uses: lane_transit_mean, lane_route_mean, lane_schedule, discharge_dwell, origin_dwell, quarter_index
SELECT statistic, carrier, origin_port, dest_port, departure_day, customer, shipper, quarter, value,
    coalesce(n, voyages) AS n
FROM (
    SELECT *, 'mean_all_departed' AS statistic, mean_all_departed AS value FROM lane_transit_mean
    UNION ALL BY NAME SELECT *, 'route_mean' AS statistic, route_mean AS value FROM lane_route_mean
    UNION ALL BY NAME SELECT *, 'schedule' AS statistic, schedule AS value FROM lane_schedule
    UNION ALL BY NAME SELECT *, 'pod_mean' AS statistic, pod_mean AS value FROM discharge_dwell
    UNION ALL BY NAME SELECT *, 'pod_std' AS statistic, pod_std AS value FROM discharge_dwell
    UNION ALL BY NAME SELECT *, 'poo_mean' AS statistic, poo_mean AS value FROM origin_dwell
    UNION ALL BY NAME SELECT *, 'poo_std' AS statistic, poo_std AS value FROM origin_dwell
    UNION ALL BY NAME SELECT *, 'quarter_z' AS statistic, quarter_z AS value FROM quarter_index
)
