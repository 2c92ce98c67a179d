-- uses: port_summary
SELECT port, arrival_date, cap, (lag(cap, 2) OVER days + lag(cap) OVER days + cap) / 3 AS trailing_cap
FROM port_summary
WINDOW days AS (PARTITION BY port ORDER BY arrival_date)
