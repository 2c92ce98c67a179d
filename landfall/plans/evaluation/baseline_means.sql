-- The baseline's prediction for each milestone and lane.
-- uses: baseline_rows
SELECT milestone, carrier, origin_port, dest_port, cutoff, round_even(avg(y::DOUBLE) * 100, 0) / 100 AS y_hat
FROM baseline_rows
WHERE unload < cutoff
GROUP BY ALL
