SELECT kind, status, accepted, count(*) AS captures FROM captures GROUP BY ALL
