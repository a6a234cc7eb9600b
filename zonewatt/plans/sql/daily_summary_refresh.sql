WITH touched AS (
    SELECT zone, getdatadatetime::DATE AS poll_day, true AS refreshed FROM winning_messages
    UNION
    SELECT zone, poll_day, true FROM usable_readings SEMI JOIN winning_messages USING (id)
), summary AS (
    SELECT zone, getdatadatetime::DATE AS poll_day, count(*) AS n_readings,
           avg(coalesce(consumption_total, 0)) AS avg_consumption,
           max(coalesce(consumption_total, 0)) AS max_consumption,
           avg(coalesce(production_total, 0)) AS avg_production
    FROM upserted_readings WHERE trim(zone, ' ') <> '' AND getdatadatetime IS NOT NULL GROUP BY ALL
)
SELECT summary.*, refreshed IS TRUE AS refreshed FROM summary LEFT JOIN touched USING (zone, poll_day)
