WITH baselines AS (
    SELECT zone, hour(getdatadatetime) AS hour_of_day, sum(consumption_total) AS mw, count(*)::HUGEINT AS n
    FROM usable_readings WHERE consumption_total > 0 GROUP BY ALL
)
SELECT DISTINCT id, m.zone, getdatadatetime, consumption_total, mw / n AS baseline_mw,
       CASE WHEN 4 * n * consumption_total > 5 * mw THEN 'high'
            WHEN 4 * n * consumption_total < 3 * mw THEN 'low' END AS direction
FROM valid_messages m JOIN baselines b ON b.zone = m.zone AND b.hour_of_day = hour(getdatadatetime)
WHERE consumption_total > 0 AND direction IS NOT NULL
