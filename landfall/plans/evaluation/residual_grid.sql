-- uses: scored_shipments
SELECT milestone, y, floor(error)::INT AS error_day, count(*) AS n, n / sum(n) OVER (PARTITION BY milestone) AS share
FROM scored_shipments
WHERE in_service
GROUP BY milestone, y, error_day
