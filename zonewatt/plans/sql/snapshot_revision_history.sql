WITH marked AS (
    SELECT *, (isEstimated, consumption_total, production_total, import_total, export_total) AS content,
           content IS DISTINCT FROM lag(content) OVER (PARTITION BY zone, snapshot_time ORDER BY poll_order) AS starts
    FROM valid_messages WHERE snapshot_time IS NOT NULL
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY zone, snapshot_time ORDER BY poll_order))::INT AS version_no
    FROM marked
)
SELECT zone, snapshot_time, version_no, min(getdatadatetime) AS valid_from,
       lead(min(getdatadatetime)) OVER (PARTITION BY zone, snapshot_time ORDER BY version_no) AS valid_to,
       count(*) AS n_messages, any_value(isEstimated) AS is_estimated, any_value(COLUMNS('_total$'))
FROM numbered GROUP BY zone, snapshot_time, version_no
