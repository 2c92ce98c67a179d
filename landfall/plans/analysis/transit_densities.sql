-- uses: typed_shipments
WITH observations AS (
    SELECT 'y_receive' AS series, y_receive AS v FROM typed_shipments WHERE y_receive > 20 AND y_receive < 70
    UNION ALL
    SELECT CASE origin_service WHEN 'CFS' THEN 'poo_cfs' ELSE 'poo_other' END, atd - actual_receipt FROM typed_shipments
), extents AS (
    SELECT series, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) - 3 * h AS low, max(v) + 3 * h AS high
    FROM observations
    GROUP BY series
    HAVING count(DISTINCT v) > 1
), grid AS (
    SELECT *, low + (point - 1) * (high - low) / 99 AS x
    FROM (SELECT *, unnest(range(1, 101))::INT AS point FROM extents)
), estimates AS (
    SELECT series, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density, h AS bandwidth
    FROM grid JOIN observations USING (series)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM estimates
