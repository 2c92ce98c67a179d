-- uses: scored_shipments
WITH entrants AS (
    SELECT DISTINCT run_id, milestone, family FROM scored_shipments JOIN model_runs USING (run_id, milestone)
), common AS (
    SELECT milestone, record_id
    FROM scored_shipments s
    GROUP BY milestone, record_id
    HAVING count(*) = (SELECT count(*) FROM entrants WHERE entrants.milestone = s.milestone)
), metrics AS (
    SELECT run_id, count(*) AS n, round_even(avg(abs(error)) * 100, 0) / 100 AS mae,
        round_even((1 - avg(error * error) / nullif(var_pop(y), 0)) * 100, 0) / 100 + 0.0 AS r2
    FROM scored_shipments JOIN common USING (milestone, record_id)
    GROUP BY ALL
)
SELECT run_id, milestone, family, coalesce(n, 0) AS n, mae, r2,
    (row_number() OVER (PARTITION BY milestone ORDER BY r2 NULLS LAST, run_id))::INT AS position
FROM entrants LEFT JOIN metrics USING (run_id)
