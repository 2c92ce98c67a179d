-- uses: scored_shipments
SELECT run_id, milestone, count(*) AS n,
    round_even(avg(-error) * 100, 0) / 100 + 0.0 AS me,
    round_even(avg(abs(error)) * 100, 0) / 100 AS mae,
    round_even(avg(abs(error) / y) * 10000, 0) / 10000 AS mape,
    round_even(sqrt(avg(error * error)) * 100, 0) / 100 AS rmse,
    round_even((1 - avg(error * error) / nullif(var_pop(y), 0)) * 100, 0) / 100 + 0.0 AS r2
FROM scored_shipments
GROUP BY ALL
