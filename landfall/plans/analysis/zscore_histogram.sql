-- uses: lane_zscores
WITH binned AS (
    SELECT on_schedule, min(zscore) OVER departures AS lo, max(zscore) OVER departures AS hi,
        CASE WHEN hi = lo THEN 1 ELSE least(floor(10 * (zscore - lo) / (hi - lo) + 1e-9) + 1, 10) END::INT AS bin
    FROM lane_zscores
    WINDOW departures AS (PARTITION BY on_schedule)
)
SELECT on_schedule, bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_low, lo + bin * (hi - lo) / 10 AS bin_high,
    count(*) AS n
FROM binned
GROUP BY ALL
