-- uses: port_summary
SELECT port, year, month(arrival_date)::INT AS month, date_trunc('month', arrival_date)::DATE AS month_start,
    count(*) AS days, sum(containers)::BIGINT AS containers, avg(cap) AS mean_cap
FROM port_summary
GROUP BY ALL
