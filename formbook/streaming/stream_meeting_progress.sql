WITH tried AS (
    SELECT kind, meeting_id, race_no, max(fetched_at) AS fetched_at,
        CASE WHEN bool_or(accepted) THEN 'fetched'
            WHEN last(status ORDER BY fetched_at, capture_id) = 404 THEN 'not_found' ELSE 'failing' END AS state
    FROM captures WHERE kind <> 'other' GROUP BY kind, meeting_id, race_no
)
SELECT kind, meeting_id, (count(*) FILTER (state = 'fetched'))::INT AS fetched,
    (count(*) FILTER (state = 'not_found'))::INT AS not_found, (count(*) FILTER (state = 'failing'))::INT AS failing,
    (12 - count(*))::INT AS untried, bool_or(race_no = 1 AND state = 'fetched') AS opener_fetched,
    max(fetched_at) AS last_fetched_at
FROM tried
GROUP BY kind, meeting_id
