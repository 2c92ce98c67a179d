-- The inner rounding clears the noise that would hide a deviation lying exactly between two tenths.
-- uses: repeated_history
SELECT dest_port, customer, count(*) AS n, round_even(avg(pod::DOUBLE) * 10, 0) / 10 AS pod_mean,
    round_even(round(stddev_samp(pod), 11) * 10, 0) / 10 AS pod_std
FROM repeated_history
WHERE history = 'voyage' AND dest_port IS NOT NULL AND customer IS NOT NULL
GROUP BY ALL
