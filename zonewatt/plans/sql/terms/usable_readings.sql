-- The stored readings that have a zone and a poll time, with null measures as 0 and some sums of fuels.
SELECT *, getdatadatetime::DATE AS poll_day,
       cons_geothermal::BIGINT + cons_biomass + cons_solar + cons_wind + cons_hydro AS renewable_used,
       renewable_used + cons_nuclear + cons_coal + cons_gas + cons_oil + cons_unknown AS all_used,
       prod_wind::BIGINT + prod_solar AS wind_solar_made,
       wind_solar_made + prod_geothermal + prod_biomass + prod_hydro AS renewable_made,
       prod_coal::BIGINT + prod_gas + prod_oil AS fossil_made,
       renewable_made + fossil_made + prod_nuclear + prod_unknown AS all_made
FROM (SELECT id, zoneid, zone, getdatadatetime, coalesce(COLUMNS('^(cons|prod)_|_total$'), 0) FROM stored_readings)
WHERE trim(zone, ' ') <> '' AND getdatadatetime IS NOT NULL
