-- uses: scored_shipments
WITH windows AS (
    SELECT milestone, error, date_trunc('week', scored_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM scored_shipments
    JOIN (SELECT DISTINCT record_id, run_id, scored_at FROM forecast_log) USING (record_id, run_id)
    WHERE in_service
)
SELECT milestone, window_start, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae FROM windows GROUP BY ALL
