-- uses: scored_shipments, baseline_means
SELECT milestone, carrier, origin_port, dest_port, count(*) AS n, stddev_samp(y) AS y_std,
    avg(abs(error)) AS model_mae, avg(abs(y - baseline_means.y_hat)) AS baseline_mae, baseline_mae - model_mae AS gain
FROM scored_shipments JOIN baseline_means USING (milestone, carrier, origin_port, dest_port)
WHERE in_service AND unload >= cutoff
GROUP BY milestone, carrier, origin_port, dest_port
