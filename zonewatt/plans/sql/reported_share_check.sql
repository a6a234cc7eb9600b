WITH sums AS (
    SELECT *, cons_geothermal::HUGEINT + cons_biomass + cons_solar + cons_wind + cons_hydro AS renewable,
           renewable + cons_nuclear + cons_coal + cons_gas + cons_oil + cons_unknown AS whole
    FROM snapshots
), metrics AS (
    SELECT zone, 'renewable' AS metric, renewablePercentage AS reported, renewable AS part, whole FROM sums
    UNION ALL
    SELECT zone, 'fossil_free', fossilFreePercentage, renewable + cons_nuclear, whole FROM sums
)
SELECT zone, metric, count(*) AS n_snapshots, avg(reported) AS avg_reported, avg(100 * part / whole) AS avg_computed,
       count(*) FILTER (abs(reported * whole - 100 * part) > whole) AS n_off
FROM metrics WHERE reported IS NOT NULL AND whole > 0 GROUP BY ALL
