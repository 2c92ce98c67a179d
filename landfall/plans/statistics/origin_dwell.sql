-- The inner rounding clears the noise that would hide a deviation lying exactly between two tenths.
-- uses: repeated_history
SELECT origin_port, shipper, count(*) AS n, round_even(avg(poo::DOUBLE) * 10, 0) / 10 AS poo_mean,
    round_even(round(stddev_samp(poo), 11) * 10, 0) / 10 AS poo_std
FROM repeated_history
WHERE history = 'origin' AND origin_port IS NOT NULL AND shipper IS NOT NULL
GROUP BY ALL
