-- uses: distinct_voyages
SELECT carrier, origin_port, dest_port, departure_day, count(*) AS voyages,
    round_even(avg(route::DOUBLE) * 10, 0) / 10 AS schedule
FROM distinct_voyages
GROUP BY ALL
HAVING voyages >= 5
