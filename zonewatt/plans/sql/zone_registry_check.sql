WITH entries AS (
    SELECT id AS entry_id, CASE WHEN regexp_full_match(id, '[0-9]{1,9}') THEN id::INT END AS zoneid,
           headers.zone AS zone, params['auth-token'] AS token
    FROM zone_registry
)
SELECT entry_id, zoneid, zone, (SELECT count(*) FROM calls WHERE calls.zone = entries.zone) AS n_requests,
       CASE WHEN coalesce(trim(zone, ' '), '') = '' THEN 'missing_zone'
            WHEN zoneid IS NULL THEN 'bad_id'
            WHEN coalesce(token, '') = '' THEN 'missing_token'
            WHEN count(*) OVER (PARTITION BY translate(trim(zone, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                       'abcdefghijklmnopqrstuvwxyz')) > 1 THEN 'repeated_zone'
            WHEN count(*) OVER (PARTITION BY zoneid) > 1 THEN 'repeated_id' END AS problem
FROM entries
