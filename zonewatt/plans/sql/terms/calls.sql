-- The recorded calls, with the time in UTC and the body's members if it is a JSON object.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
       try(body::JSON::MAP(VARCHAR, JSON)) AS members,
       coalesce(http_status BETWEEN 200 AND 299 AND members IS NOT NULL, false) AS publishable
FROM api_responses
