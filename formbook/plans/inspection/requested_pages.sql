SELECT url, race_id, count(*) AS requests,
    (SELECT last(capture_id ORDER BY fetched_at, capture_id) FROM captures WHERE accepted AND url = r.url) AS capture_id
FROM request_races r
GROUP BY url, race_id
