-- reads: grown_extracts as shipment_extracts
-- uses: counted_statistics
SELECT *, (SELECT count(*) FROM clean_shipments) AS n_clean FROM counted_statistics
