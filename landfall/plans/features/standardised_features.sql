-- uses: features_gate_in, holdout_split
WITH cells AS (
    UNPIVOT (
        SELECT f.* EXCLUDE (unload), part
        FROM features_gate_in f JOIN holdout_split USING (record_id)
        WHERE milestone = 'gate_in'
    )
    ON COLUMNS(* EXCLUDE (record_id, part, y)) INTO NAME feature VALUE value
), scaling AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS deviation
    FROM cells
    WHERE part = 'train'
    GROUP BY ALL
), scaled AS (
    PIVOT (SELECT record_id, part, y, feature, (value - mean) / deviation AS z FROM cells JOIN scaling USING (feature))
    ON feature IN ('pod_mean', 'pod_std', 'poo_mean', 'poo_std', 'quarter_z', 'schedule', 'is_cfs', 'holiday')
    USING min(z)
)
SELECT * EXCLUDE (y), y FROM scaled
