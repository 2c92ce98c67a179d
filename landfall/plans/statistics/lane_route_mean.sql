-- uses: distinct_voyages
SELECT carrier, origin_port, dest_port, count(*) AS voyages, round_even(avg(route::DOUBLE) * 10, 0) / 10 AS route_mean
FROM distinct_voyages
GROUP BY ALL
