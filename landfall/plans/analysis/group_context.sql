-- uses: typed_shipments
SELECT record_id, y_depart,
    CASE WHEN carrier || origin_port || dest_port IS NOT NULL THEN count(*) OVER lane END AS lane_records,
    CASE WHEN lane_records IS NOT NULL THEN coalesce(sum(y_depart) OVER lane, 0)::BIGINT END AS lane_days,
    CASE WHEN carrier IS NOT NULL THEN avg(y_depart) OVER (PARTITION BY carrier) END AS carrier_mean
FROM typed_shipments
WINDOW lane AS (PARTITION BY carrier, origin_port, dest_port)
