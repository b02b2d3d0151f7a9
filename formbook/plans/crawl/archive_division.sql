SELECT kind, make_date(race_id[1:4]::INT, race_id[5:6]::INT, 1) AS race_month, count(*) AS captures,
    count(DISTINCT url) AS urls, max(fetched_at) AS last_fetched_at
FROM captures
GROUP BY ALL
