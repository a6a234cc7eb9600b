-- The archive in table order. An id that is no UUID and a time that never was are null.
SELECT CASE WHEN regexp_full_match(id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
            THEN lower(id) END AS id,
       zoneid, zone,
       CASE WHEN regexp_full_match(getdatadatetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(getdatadatetime, '%Y-%m-%d %H:%M:%S') END AS getdatadatetime,
       cons_nuclear, cons_geothermal, cons_biomass, cons_coal, cons_solar,
       cons_wind, cons_hydro, cons_gas, cons_oil, cons_unknown,
       prod_nuclear, prod_geothermal, prod_biomass, prod_coal, prod_solar,
       prod_wind, prod_hydro, prod_gas, prod_oil, prod_unknown,
       consumption_total, production_total, import_total, export_total
FROM archive_readings
