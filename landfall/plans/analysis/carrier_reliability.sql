-- uses: typed_shipments
WITH carriers AS (
    SELECT carrier, origin_port, dest_port, count(*) AS sailings, count(*) FILTER (atd > etd) AS late_departures,
        count(*) FILTER (ata <= eta) AS on_time, on_time / sailings AS on_time_share, avg(ata - eta) AS mean_delay
    FROM (SELECT DISTINCT carrier, origin_port, dest_port, etd, atd, eta, ata FROM typed_shipments)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY carrier, origin_port, dest_port
    HAVING sailings >= 5
)
SELECT *, (row_number() OVER route)::INT AS position
FROM carriers
WINDOW route AS (PARTITION BY origin_port, dest_port ORDER BY on_time_share DESC, sailings DESC, carrier)
