-- uses: clean_shipments
WITH legs AS (
    SELECT *, (ata - atd)::INT AS route, (unload - ata)::INT AS pod, (atd - actual_receipt)::INT AS poo
    FROM clean_shipments
), plausible AS (
    SELECT 'voyage' AS history, * FROM legs
    WHERE cap > 0 AND route > 0 AND pod BETWEEN 0 AND 3 AND y_depart > 0 AND y_depart < 40
    UNION ALL
    SELECT 'origin', * FROM legs WHERE poo > 0 AND poo < 30
), kept AS (
    SELECT * FROM plausible QUALIFY unload < max(unload) OVER (PARTITION BY history) - 365
)
SELECT history, record_id, unload, route, pod, poo,
    CASE WHEN unload > max(unload) OVER (PARTITION BY history) - 365 THEN 2 ELSE 1 END AS weight
FROM kept
