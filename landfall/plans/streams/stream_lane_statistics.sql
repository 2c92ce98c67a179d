-- uses: typed_shipments
WITH passages AS (
    SELECT * FROM typed_shipments WHERE ata > atd AND unload - ata BETWEEN 0 AND 3 AND y_depart > 0 AND y_depart < 40
), transit AS (
    SELECT carrier, origin_port, dest_port, count(*) AS n, avg(y_depart) AS mean_days, stddev_samp(y_depart) AS std_days
    FROM passages
    GROUP BY ALL
), at_sea AS (
    SELECT carrier, origin_port, dest_port, count(*) AS voyages, avg(ata - atd) AS route_mean
    FROM (SELECT DISTINCT carrier, origin_port, dest_port, atd, ata FROM passages)
    GROUP BY ALL
)
SELECT * FROM transit JOIN at_sea USING (carrier, origin_port, dest_port)
