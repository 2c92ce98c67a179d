-- uses: scored_shipments
WITH dated AS (
    SELECT *, anchor_date + round_even(y_hat, 0)::INT AS estimate,
        unload >= max(unload) OVER (PARTITION BY milestone) - 90 AS is_recent
    FROM scored_shipments
    WHERE in_service
), bounds AS (
    SELECT milestone, carrier, origin_port, dest_port, quantile_cont(error, [0.1, 0.9]) AS q
    FROM dated
    WHERE NOT is_recent
    GROUP BY ALL
), windows AS (
    SELECT *, estimate - round_even(q[2], 0)::INT AS earliest, estimate - round_even(q[1], 0)::INT AS latest
    FROM dated LEFT JOIN bounds USING (milestone, carrier, origin_port, dest_port)
    WHERE is_recent
)
SELECT milestone, date_trunc('month', unload)::DATE AS month_start, count(*) AS n,
    count(*) FILTER (earliest IS NULL) AS no_band, count(*) FILTER (unload < earliest) AS too_early,
    count(*) FILTER (unload > latest) AS too_late, n - no_band - too_early - too_late AS inside,
    inside / nullif(n - no_band, 0) AS coverage, avg(latest - earliest) AS mean_width
FROM windows
GROUP BY milestone, month_start
