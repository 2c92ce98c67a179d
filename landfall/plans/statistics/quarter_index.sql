-- uses: repeated_history
WITH scores AS (
    SELECT quarter(etd)::INT AS quarter,
        CASE WHEN has_lane
            THEN (y_depart - avg(y_depart) OVER lane) / nullif(stddev_samp(y_depart) OVER lane, 0)
        END AS z
    FROM repeated_history
    WHERE history = 'voyage'
    WINDOW lane AS (PARTITION BY carrier, origin_port, dest_port)
)
SELECT quarter, count(z) AS n, round_even(avg(z) * 10000, 0) / 10000 + 0.0 AS quarter_z
FROM scores
WHERE quarter IS NOT NULL
GROUP BY ALL
