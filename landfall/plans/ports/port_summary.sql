-- uses: dated_imports
WITH daily AS (
    SELECT port, arrival_date, sum(coalesce(containers, 0))::BIGINT AS containers
    FROM dated_imports
    WHERE port IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, year(arrival_date)::INT AS year, week(arrival_date)::INT AS week,
    max(containers) OVER (PARTITION BY port, year(arrival_date)) AS max_cap,
    round_even(containers / nullif(max_cap, 0) * 100, 0) / 100 AS cap,
    string_split(port, ',')[1] AS port_name, trim(string_split(port, ',')[2], ' ') AS city,
    string_split(port, ',')[3] AS state,
    CASE WHEN city IN ('Los Angeles', 'Long Beach', 'San Pedro', 'Oakland', 'Seattle', 'Tacoma')
        THEN 'west coast' ELSE 'east coast'
    END AS coast
FROM daily
