-- uses: baseline_rows, baseline_means
WITH errors AS (
    SELECT milestone, cutoff, unload, y, CASE WHEN unload >= cutoff THEN y_hat - y END AS error
    FROM baseline_rows LEFT JOIN baseline_means USING (milestone, carrier, origin_port, dest_port, cutoff)
)
SELECT milestone, cutoff, count(*) FILTER (unload < cutoff) AS n_train, count(*) FILTER (unload >= cutoff) AS n_test,
    count(error) AS n_scored,
    round_even(avg(abs(error)) * 100, 0) / 100 AS mae,
    round_even(avg(abs(error) / y) * 10000, 0) / 10000 AS mape,
    round_even(sqrt(avg(error * error)) * 100, 0) / 100 AS rmse,
    round_even((1 - avg(error * error) / nullif(var_pop(y) FILTER (error IS NOT NULL), 0)) * 100, 0) / 100 + 0.0 AS r2
FROM errors
GROUP BY ALL
