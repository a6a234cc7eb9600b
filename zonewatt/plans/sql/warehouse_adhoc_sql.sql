WITH zone_hours AS (
    SELECT *, date_trunc('hour', getdatadatetime) AS hour_start FROM warehouse_rows
    WHERE trim(zone, ' ') <> '' AND getdatadatetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone, hour_start ORDER BY getdatadatetime DESC, id DESC) = 1
)
SELECT zone, (SELECT count(*) FROM warehouse_rows w WHERE w.zone = h.zone) AS n_polls,
       count(*) AS n_hours, max(consumption_total) AS peak_mw
FROM zone_hours h
GROUP BY zone
