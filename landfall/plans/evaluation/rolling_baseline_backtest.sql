-- uses: baseline_rows
WITH quartered AS (
    SELECT *, date_trunc('quarter', unload)::DATE AS quarter_start FROM baseline_rows
), errors AS (
    SELECT milestone, quarter_start, (
        SELECT avg(past.y)
        FROM baseline_rows past
        WHERE past.milestone = q.milestone AND past.carrier = q.carrier AND past.origin_port = q.origin_port
            AND past.dest_port = q.dest_port AND past.unload < q.quarter_start
    ) - y AS error
    FROM quartered q
)
SELECT milestone, quarter_start, count(*) AS n, count(error) AS n_scored, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY ALL
