-- Each parsed record with its times read and the first fault that it has.
SELECT *,
       CASE WHEN regexp_full_match(GetDataDateTime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(GetDataDateTime, '%Y-%m-%d %H:%M:%S') END AS poll_time,
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
            THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%S.%gZ') END AS snapshot_time,
       CASE WHEN NOT is_object THEN 'unparseable'
            WHEN mismatch THEN 'type_mismatch'
            WHEN regexp_full_match(id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}') IS NOT TRUE
                THEN 'bad_id'
            WHEN coalesce(trim(zone, ' '), '') = '' THEN 'missing_zone'
            WHEN poll_time IS NULL THEN 'bad_time'
            ELSE 'valid' END AS verdict
FROM parsed_messages
