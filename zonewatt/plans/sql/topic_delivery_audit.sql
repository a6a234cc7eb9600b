WITH marked AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS hole,
           row_number() OVER (PARTITION BY msg_value ORDER BY msg_time, msg_partition, msg_offset) AS copy_no
    FROM checked_messages
)
SELECT msg_partition, count(*) AS n_records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(hole), 0)::BIGINT AS n_missing, coalesce(max(hole), 0) AS longest_hole,
       count(msg_value) FILTER (copy_no > 1) AS n_replays,
       count(*) FILTER (verdict = 'valid' AND msg_time > poll_time + INTERVAL 1 HOUR) AS n_late
FROM marked GROUP BY ALL
