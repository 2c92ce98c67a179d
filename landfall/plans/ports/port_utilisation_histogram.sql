-- uses: port_summary
WITH binned AS (
    SELECT port, round(cap * 100)::BIGINT AS c,
        min(c) OVER (PARTITION BY port) AS lo, max(c) OVER (PARTITION BY port) AS hi,
        CASE WHEN hi = lo THEN 1 ELSE least(10 * (c - lo) // (hi - lo) + 1, 10) END::INT AS bin
    FROM port_summary
    WHERE cap IS NOT NULL
)
SELECT port, bin, (lo + (bin - 1) * (hi - lo) / 10) / 100 AS bin_low, (lo + bin * (hi - lo) / 10) / 100 AS bin_high,
    count(*) AS days
FROM binned
GROUP BY ALL
