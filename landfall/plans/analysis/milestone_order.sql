-- uses: typed_shipments
WITH events AS (
    SELECT record_id, unnest(range(7)) AS step,
        unnest(['book_date', 'actual_receipt', 'consolidation_date', 'gate_in', 'atd', 'ata', 'unload']) AS event,
        unnest([book_date, actual_receipt, consolidation_date, gate_in, atd, ata, unload]) AS event_date
    FROM typed_shipments
)
SELECT record_id, event, event_date, (row_number() OVER by_date)::INT AS position,
    (event_date - lag(event_date) OVER by_date)::INT AS days_since_previous,
    max(event_date) OVER (PARTITION BY record_id ORDER BY step) > event_date AS out_of_order
FROM events
WHERE event_date IS NOT NULL
WINDOW by_date AS (PARTITION BY record_id ORDER BY event_date, step)
