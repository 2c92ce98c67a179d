-- Every record with the first cleaning rule that it fails, or 'kept'.
SELECT *,
    CASE
        WHEN dest_country IS DISTINCT FROM 'UNITED STATES' THEN 'out_of_scope'
        WHEN coalesce(unload, '') IN ('', 'NA') THEN 'not_unloaded'
        WHEN substr(book_date, 7, 4) > '2500' OR regexp_matches(book_date, '3016|6186|2528|7340|0006')
            THEN 'bad_book_date'
        ELSE 'kept'
    END AS outcome
FROM shipment_extracts
