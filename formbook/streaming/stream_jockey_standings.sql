SELECT race_year, known_jockey AS jockey_id, count(*) AS starts, count(*) FILTER (won) AS wins,
    count(*) FILTER (place <= 3) AS top3, max(race_id) AS last_race_id
FROM starts
WHERE known_jockey IS NOT NULL
GROUP BY race_year, known_jockey
