SELECT request_id, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS getdatadatetime FROM calls
