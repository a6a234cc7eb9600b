WITH sums AS (
    SELECT *, unnest(['consumption', 'production', 'exchange']) AS subtable,
           unnest([all_used + consumption_total, all_made + production_total,
                   import_total::BIGINT + export_total]) AS mw
    FROM usable_readings
)
SELECT subtable, zone, count(*) AS n_rows, min(getdatadatetime) AS first_poll, max(getdatadatetime) AS last_poll,
       sum(mw)::BIGINT AS control_sum
FROM sums GROUP BY ALL
