-- The import records with their arrival date typed; null if it is unreadable.
SELECT * REPLACE (
    CASE WHEN regexp_matches(arrival_date, '^\d{4}-\d\d-\d\d') AND arrival_date NOT LIKE '0000%'
        THEN try_cast(left(arrival_date, 10) AS DATE)
    END AS arrival_date
)
FROM port_imports
