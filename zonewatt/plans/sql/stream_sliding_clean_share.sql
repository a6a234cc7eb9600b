WITH spread AS (
    SELECT *, date_trunc('hour', getdatadatetime) - to_hours(unnest(range(6))) AS window_start FROM valid_messages
), sums AS (
    SELECT zone, window_start, count(*) AS n_readings, sum(cons_nuclear) AS nuclear,
           sum(cons_geothermal::BIGINT + cons_biomass + cons_solar + cons_wind + cons_hydro) AS renewable,
           sum(cons_coal::BIGINT + cons_gas + cons_oil + cons_unknown) AS rest
    FROM spread GROUP BY ALL
)
SELECT zone, window_start, n_readings, 100 * renewable / nullif(renewable + nuclear + rest, 0) AS renewable_pct,
       100 * (renewable + nuclear) / nullif(renewable + nuclear + rest, 0) AS fossil_free_pct
FROM sums
