-- For each zone and hour described, the valid message that was polled last.
SELECT * FROM valid_messages
WHERE snapshot_time IS NOT NULL
QUALIFY poll_order = max(poll_order) OVER (PARTITION BY zone, snapshot_time)
