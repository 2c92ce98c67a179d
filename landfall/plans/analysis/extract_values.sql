-- Every source field of every record, with missing values as null.
SELECT batch, field, nullif(nullif(value, ''), 'NA') AS value
FROM shipment_extracts
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (record_id, customer, batch, exported_at))))
