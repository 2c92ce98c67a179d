-- uses: typed_shipments, lane_summary
SELECT record_id, carrier, origin_port, dest_port, atd, y_depart,
    CASE WHEN std = 0 THEN 0 ELSE (y_depart - mean) / std END AS zscore, atd = etd IS TRUE AS on_schedule
FROM typed_shipments JOIN lane_summary USING (carrier, origin_port, dest_port)
WHERE y_depart IS NOT NULL AND std IS NOT NULL
