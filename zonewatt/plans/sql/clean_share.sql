SELECT id, zone, getdatadatetime, 100 * renewable_used / nullif(all_used, 0) AS renewable_pct,
       100 * (renewable_used + cons_nuclear) / nullif(all_used, 0) AS fossil_free_pct
FROM usable_readings
