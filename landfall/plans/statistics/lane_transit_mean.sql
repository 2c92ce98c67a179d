-- uses: repeated_history
SELECT carrier, origin_port, dest_port, count(*) AS n,
    round_even(avg(y_depart::DOUBLE) * 100, 0) / 100 AS mean_all_departed
FROM repeated_history
WHERE history = 'voyage' AND has_lane
GROUP BY ALL
