-- uses: port_summary
WITH smoothed AS (
    SELECT upper(city) AS city, dayofyear(arrival_date)::INT AS doy, avg(cap) OVER neighbours AS cap
    FROM port_summary
    WHERE city IS NOT NULL
    WINDOW neighbours AS (
        PARTITION BY upper(city), year ORDER BY arrival_date, port ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    )
)
SELECT city, doy, avg(cap) AS cap FROM smoothed GROUP BY ALL
