WITH candidates AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, getdatadatetime) AS period_start,
           row_number() OVER (ORDER BY getdatadatetime, id) AS position,
           unnest(['first', 'last', 'low', 'high']) AS point_kind
    FROM usable_readings
)
SELECT zone, period_start, point_kind, id, getdatadatetime, consumption_total FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY zone, period_start, point_kind
    ORDER BY CASE point_kind WHEN 'last' THEN -position WHEN 'low' THEN consumption_total
                             WHEN 'high' THEN -consumption_total::BIGINT END, position)
