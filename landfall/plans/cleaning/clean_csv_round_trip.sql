-- uses: clean_shipments
SELECT * FROM clean_shipments
