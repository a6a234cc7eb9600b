SELECT request_id, zone, fetched_at, http_status, body, zoneid,
       CASE WHEN request_id IS NULL THEN 'no_recorded_call' END AS error
FROM polls
