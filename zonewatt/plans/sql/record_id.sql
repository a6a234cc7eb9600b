SELECT request_id, format('{}-{}-8{}-a{}-{}', h[1:8], h[9:12], h[13:15], h[16:18], h[19:30]) AS id
FROM (SELECT request_id, sha256(request_id::VARCHAR) AS h FROM calls)
