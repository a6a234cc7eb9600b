WITH answers AS (
    SELECT *,
           [members['power' || name || 'Breakdown']
            FOR name IN ['Consumption', 'Production', 'Import', 'Export']] AS maps,
           [members['power' || name || 'Total']
            FOR name IN ['Consumption', 'Production', 'Import', 'Export']] AS totals,
           totals || [members['fossilFreePercentage'], members['renewablePercentage']]
           || flatten([map_values(try_cast(m AS MAP(VARCHAR, JSON))) FOR m IN maps]) AS numbers
    FROM polls WHERE publishable
), warehouse AS (
    SELECT zone, getdatadatetime, [consumption_total, production_total, import_total, export_total] AS totals
    FROM upserted_readings
    UNION ALL
    SELECT members['zone'] ->> '$', date_trunc('second', fetched_at), try_cast(totals AS INT[])
    FROM answers
    WHERE trim(members['zone'] ->> '$', ' ') <> ''
      AND coalesce(json_type(members['isEstimated']), 'BOOLEAN') = 'BOOLEAN'
      AND len([m FOR m IN maps IF json_type(m) <> 'OBJECT']) = 0
      AND len([n FOR n IN numbers
               IF n IS NOT NULL AND (NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS INT) IS NULL)]) = 0
)
SELECT zone, getdatadatetime::DATE AS poll_day, count(*) AS n_rows, max(getdatadatetime) AS last_poll,
       sum(coalesce(totals[1], 0))::BIGINT AS consumption_sum, sum(coalesce(totals[2], 0))::BIGINT AS production_sum,
       sum(coalesce(totals[3], 0))::BIGINT AS import_sum, sum(coalesce(totals[4], 0))::BIGINT AS export_sum
FROM warehouse GROUP BY ALL
