SELECT zone, count(*) AS n_rows, avg(consumption_total) AS avg_mw FROM archive_readings GROUP BY zone
