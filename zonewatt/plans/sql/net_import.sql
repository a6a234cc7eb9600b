SELECT zone, poll_day, count(*) AS n_readings, avg(import_total::BIGINT - export_total) AS avg_net_import_mw,
       sum(import_total::BIGINT - export_total) / nullif(sum(consumption_total), 0) AS import_dependence
FROM usable_readings GROUP BY ALL
