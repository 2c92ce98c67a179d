-- Every feature of every milestone, for the clean shipments and for the valid requests alike.
-- uses: clean_shipments, validate_requests, congestion_profile, holidays
-- uses: lane_transit_mean, lane_route_mean, lane_schedule, discharge_dwell, origin_dwell, quarter_index
WITH subjects AS (
    SELECT *, unnest(['booked', 'received', 'gate_in', 'depart']) AS milestone FROM clean_shipments
    UNION ALL BY NAME
    SELECT r.*, p.cap, (h.day IS NOT NULL)::INT AS holiday
    FROM validate_requests r
    LEFT JOIN congestion_profile p ON p.city = r.dest_port AND p.doy = dayofyear(r.eta)
    LEFT JOIN holidays h ON h.day = r.etd
    WHERE status = 'ok'
), keyed AS (
    SELECT *, quarter(CASE milestone WHEN 'booked' THEN expected_receipt ELSE etd END) AS quarter,
        dayname(CASE milestone WHEN 'depart' THEN atd ELSE etd END) AS departure_day
    FROM subjects
)
SELECT keyed.*, pod_mean, pod_std, poo_mean, poo_std, route_mean, coalesce(schedule, route_mean) AS schedule,
    mean_all_departed, quarter_z,
    (origin_service = 'CFS' IS TRUE)::INT AS is_cfs,
    (expected_receipt - book_date)::INT AS etp,
    (actual_receipt <= expected_receipt IS NOT TRUE)::INT AS poo_late,
    (actual_receipt <= latest_receipt IS NOT TRUE)::INT AS poo_latest,
    (atd > etd IS TRUE)::INT AS late_departure
FROM keyed
LEFT JOIN discharge_dwell USING (dest_port, customer)
LEFT JOIN origin_dwell USING (origin_port, shipper)
LEFT JOIN lane_transit_mean USING (carrier, origin_port, dest_port)
LEFT JOIN lane_route_mean USING (carrier, origin_port, dest_port)
LEFT JOIN lane_schedule USING (carrier, origin_port, dest_port, departure_day)
LEFT JOIN quarter_index USING (quarter)
