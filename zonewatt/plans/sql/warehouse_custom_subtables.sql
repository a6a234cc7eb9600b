WITH zone_hours AS (
    SELECT *, date_trunc('hour', getdatadatetime) AS hour_start
    FROM (SELECT 1 AS build_no, * FROM warehouse_rows UNION ALL BY NAME SELECT 2 AS build_no, * FROM stored_readings)
    WHERE trim(zone, ' ') <> '' AND getdatadatetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY build_no, zone, hour_start ORDER BY getdatadatetime DESC, id DESC) = 1
)
SELECT build_no, hour_start, count(*) AS n_zones,
       sum(coalesce(consumption_total, 0))::BIGINT AS consumption_mw,
       sum(coalesce(production_total, 0))::BIGINT AS production_mw,
       sum(coalesce(import_total, 0))::BIGINT AS import_mw,
       sum(coalesce(export_total, 0))::BIGINT AS export_mw
FROM zone_hours
GROUP BY build_no, hour_start
