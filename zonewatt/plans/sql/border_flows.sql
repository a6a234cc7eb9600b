SELECT zone, neighbour, direction, count(*) AS n_reports, avg(mw) AS avg_mw, max(mw) AS max_mw
FROM border_entries GROUP BY ALL
