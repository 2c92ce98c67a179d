-- uses: typed_shipments, congestion_profile, holidays
SELECT s.*, dayofyear(s.eta)::INT AS doy, p.city, p.cap, (h.day IS NOT NULL)::INT AS holiday
FROM typed_shipments s
LEFT JOIN congestion_profile p ON p.city = s.dest_port AND p.doy = dayofyear(s.eta)
LEFT JOIN holidays h ON h.day = s.etd
