-- uses: typed_shipments
WITH measures AS (
    SELECT unnest(['y_book', 'y_receive', 'y_gate', 'y_depart', 'etp', 'poo', 'route', 'pod']) AS measure
), cells AS (
    FROM (
        SELECT record_id, y_book, y_receive, y_gate, y_depart,
            expected_receipt - book_date AS etp, atd - actual_receipt AS poo, ata - atd AS route, unload - ata AS pod
        FROM typed_shipments
    ) UNPIVOT INCLUDE NULLS (days FOR measure IN (COLUMNS(* EXCLUDE (record_id))))
)
SELECT measure, count(days) AS n, count(record_id) - count(days) AS missing, min(days)::INT AS min_value,
    quantile_cont(days, 0.25) AS q1, median(days) AS median, avg(days) AS mean, quantile_cont(days, 0.75) AS q3,
    max(days)::INT AS max_value
FROM measures LEFT JOIN cells USING (measure)
GROUP BY ALL
