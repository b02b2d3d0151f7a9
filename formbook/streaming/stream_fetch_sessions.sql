WITH spaced AS (
    SELECT *, epoch_us(fetched_at)
        - lag(epoch_us(fetched_at)) OVER (PARTITION BY kind, meeting_id ORDER BY fetched_at, capture_id) AS gap
    FROM captures WHERE kind <> 'other'
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600e6) OVER (PARTITION BY kind, meeting_id ORDER BY fetched_at) AS visit
    FROM spaced
)
SELECT kind, meeting_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS captures,
    count(DISTINCT race_id)::INT AS races, count(*) FILTER (NOT accepted) AS failures,
    count(*) FILTER (gap < 1e6) AS hasty
FROM numbered
GROUP BY kind, meeting_id, visit
