-- uses: lane_zscores
WITH periods AS (
    SELECT unnest(['week', 'quarter']) AS grain, year(atd)::INT AS year,
        unnest([week(atd), quarter(atd)])::INT AS period, zscore
    FROM lane_zscores
)
SELECT grain, year, period, (row_number() OVER (PARTITION BY grain, year ORDER BY period))::INT AS position,
    count(*) AS n, avg(zscore) AS mean_z
FROM periods
GROUP BY grain, year, period
