-- uses: port_summary
SELECT port, arrival_date, containers, max_cap, cap FROM port_summary
