-- uses: clean_shipments
WITH described AS (
    SELECT record_id, customer, (expected_receipt - book_date)::INT AS time_to_port,
        (origin_service = 'CFS' IS TRUE)::INT AS consolidation,
        median(atd - actual_receipt) OVER origin AS median_po, stddev_samp(atd - actual_receipt) OVER origin AS std_po,
        median(unload - ata) OVER discharge AS median_pd, stddev_samp(unload - ata) OVER discharge AS std_pd,
        stddev_samp(ata - atd) OVER (PARTITION BY carrier, origin_port, dest_port) AS std_route,
        avg(ata - atd) OVER (PARTITION BY carrier, origin_port, dest_port, dayname(atd)) AS mean_schedule,
        cap, holiday,
        (quarter(etd) = 1 IS TRUE)::INT AS q1,
        (quarter(etd) = 2 IS TRUE)::INT AS q2,
        (quarter(etd) = 3 IS TRUE)::INT AS q3
    FROM clean_shipments
    WINDOW origin AS (PARTITION BY origin_port, shipper), discharge AS (PARTITION BY dest_port, customer)
    QUALIFY carrier || origin_port || dest_port || shipper IS NOT NULL
)
SELECT * FROM described WHERE COLUMNS(* EXCLUDE (time_to_port)) IS NOT NULL
