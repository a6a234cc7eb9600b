WITH factors(fuel, kg_per_mwh) AS (
    VALUES ('nuclear', 12), ('geothermal', 38), ('biomass', 230), ('coal', 820), ('solar', 45),
           ('wind', 11), ('hydro', 24), ('gas', 490), ('oil', 650), ('unknown', 700)
), figures AS (
    UNPIVOT (SELECT * FROM hourly_readings) ON COLUMNS('^(cons|prod)_') INTO NAME figure VALUE mw
), energy AS (
    SELECT zone, hour_start, figure[:4] AS side, greatest(mw, 0)::DOUBLE AS mwh, mwh * kg_per_mwh AS kg
    FROM figures JOIN factors ON fuel = figure[6:]
)
SELECT zone, hour_start::DATE AS poll_day, count(DISTINCT hour_start) AS n_hours,
       sum(kg) FILTER (side = 'cons') AS consumption_kg,
       sum(kg) FILTER (side = 'prod') AS production_kg,
       consumption_kg / nullif(sum(mwh) FILTER (side = 'cons'), 0) AS consumption_intensity,
       production_kg / nullif(sum(mwh) FILTER (side = 'prod'), 0) AS production_intensity
FROM energy
GROUP BY zone, poll_day
