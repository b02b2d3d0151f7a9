WITH earlier AS (
    SELECT s.row_id, s.race_id, s.race_date, s.known_horse, s.known_jockey,
        count(e.row_id)::INT AS prior_starts, (count(*) FILTER (e.won))::INT AS prior_wins,
        max(e.race_date) AS last_date, list(e.place ORDER BY e.race_id DESC, e.row_id DESC) AS places
    FROM starts s LEFT JOIN starts e ON e.known_horse = s.known_horse AND e.race_date < s.race_date
    WHERE s.known_horse IS NOT NULL
    GROUP BY ALL
)
SELECT row_id, race_id, known_horse AS horse_id, prior_starts, prior_wins,
    (race_date - last_date)::INT AS days_since_last, places[1] AS last_place, list_avg(places[:3]) AS mean_place_last3,
    if(known_jockey IS NULL, NULL, rides) AS jockey_starts, if(known_jockey IS NULL, NULL, wins) AS jockey_wins
FROM earlier s JOIN LATERAL (
    SELECT count(*) AS rides, count(*) FILTER (won) AS wins FROM starts j
    WHERE j.known_jockey = s.known_jockey AND s.race_date - j.race_date BETWEEN 1 AND 365
) ON true
