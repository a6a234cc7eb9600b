WITH curves AS (
    SELECT zone, count(*) AS n_hours, list(consumption_total ORDER BY consumption_total DESC) AS loads
    FROM hourly_load GROUP BY zone
)
SELECT zone, pct::INT AS pct_of_hours, n_hours, loads[greatest(1, ceil(pct * n_hours / 100))::BIGINT] AS load_mw
FROM (SELECT *, unnest(generate_series(0, 100, 5)) AS pct FROM curves)
