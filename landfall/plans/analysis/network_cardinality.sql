-- uses: typed_shipments
SELECT (SELECT count(*) FROM typed_shipments) AS records,
    (SELECT count(*) FROM (SELECT DISTINCT origin_port || ' ' || dest_port FROM typed_shipments)) AS routes,
    (SELECT count(*) FROM (SELECT DISTINCT carrier FROM typed_shipments)) AS carriers,
    (SELECT count(*) FROM (SELECT DISTINCT shipper FROM typed_shipments)) AS shippers
