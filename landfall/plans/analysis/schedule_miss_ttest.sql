-- The probability comes from the finite series for whole degrees of freedom (Abramowitz and Stegun, 26.7.3-4).
-- uses: lane_zscores
WITH groups AS (
    SELECT count(*) FILTER (on_schedule) AS n_on, count(*) FILTER (NOT on_schedule) AS n_off,
        avg(zscore) FILTER (on_schedule) AS mean_on, avg(zscore) FILTER (NOT on_schedule) AS mean_off,
        n_on + n_off - 2 AS df,
        n_on * var_pop(zscore) FILTER (on_schedule) + n_off * var_pop(zscore) FILTER (NOT on_schedule) AS squares,
        squares / nullif(df, 0) AS v,
        (mean_on - mean_off) / sqrt(nullif(v, 0) * (1 / n_on + 1 / n_off)) AS t,
        atan(abs(t) / sqrt(greatest(df, 1))) AS angle
    FROM lane_zscores
), terms AS (
    SELECT pow(cos(angle), k) * product(CASE WHEN k < 2 THEN 1 ELSE (k - 1) / k END) OVER (ORDER BY k) AS term
    FROM (SELECT angle, unnest(range(df % 2, df - 1, 2)) AS k FROM groups)
), tail AS (
    SELECT *, 1 - CASE df % 2 WHEN 0 THEN series ELSE 2 / pi() * (angle + series) END AS p
    FROM (SELECT *, sin(angle) * (SELECT coalesce(sum(term), 0) FROM terms) AS series FROM groups)
)
SELECT n_on, n_off, mean_on, mean_off, df, t, CASE WHEN p < 1e-6 THEN 0 ELSE p END AS p_value FROM tail
