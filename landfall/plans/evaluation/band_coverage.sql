-- uses: arrival_windows
SELECT milestone, date_trunc('month', unload)::DATE AS month_start, count(*) AS n,
    count(*) FILTER (earliest IS NULL) AS no_band, count(*) FILTER (unload < earliest) AS too_early,
    count(*) FILTER (unload > latest) AS too_late, n - no_band - too_early - too_late AS inside,
    inside / nullif(n - no_band, 0) AS coverage, avg(latest - earliest) AS mean_width
FROM arrival_windows
GROUP BY milestone, month_start
