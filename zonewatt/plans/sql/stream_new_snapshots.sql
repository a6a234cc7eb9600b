SELECT DISTINCT zone, snapshot_time, updatedAt AS updated_at, isEstimated AS is_estimated,
       COLUMNS('^(cons|prod)_|_total$')
FROM valid_messages WHERE snapshot_time IS NOT NULL
