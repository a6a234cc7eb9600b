WITH sightings AS (
    SELECT id, getdatadatetime, 'topic' AS store FROM valid_messages
    UNION ALL SELECT id, getdatadatetime, 'archive' FROM typed_archive
    UNION ALL SELECT id, getdatadatetime, 'live' FROM stored_readings
    UNION ALL SELECT id, getdatadatetime, 'warehouse' FROM warehouse_rows
), ids AS (
    SELECT min(getdatadatetime)::DATE AS poll_day, bool_or(store = 'topic') AS in_topic,
           bool_or(store = 'archive') AS in_archive, bool_or(store = 'live') AS in_live,
           bool_or(store = 'warehouse') AS in_warehouse
    FROM sightings WHERE regexp_full_match(id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
    GROUP BY lower(id)
)
SELECT *, count(*) AS n_ids FROM ids GROUP BY ALL
