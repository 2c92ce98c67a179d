-- uses: port_summary
WITH smoothed AS (
    SELECT port_name, dayofyear(arrival_date)::INT AS doy, (lag(cap) OVER days + cap + lead(cap) OVER days) / 3 AS cap
    FROM port_summary
    WINDOW days AS (PARTITION BY port_name, year ORDER BY arrival_date, port)
)
SELECT port_name, doy, count(cap) AS n, avg(cap) AS cap FROM smoothed GROUP BY ALL
