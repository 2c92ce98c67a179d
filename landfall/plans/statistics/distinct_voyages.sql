-- uses: repeated_history
SELECT carrier, origin_port, dest_port, atd, ata, route, dayname(atd) AS departure_day, count(*) AS records
FROM repeated_history
WHERE history = 'voyage' AND has_lane AND copy = 0
GROUP BY ALL
