-- uses: screened_records
SELECT customer, batch, count(*) AS records,
    count(*) FILTER (outcome = 'out_of_scope') AS out_of_scope,
    count(*) FILTER (outcome = 'not_unloaded') AS not_unloaded,
    count(*) FILTER (outcome = 'bad_book_date') AS bad_book_date,
    count(*) FILTER (outcome = 'kept') AS kept
FROM screened_records
GROUP BY ALL
