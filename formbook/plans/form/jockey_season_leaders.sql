WITH seasons AS (
    SELECT race_year, known_jockey AS jockey_id, count(*) AS starts, count(*) FILTER (won) AS wins,
        count(*) FILTER (place = 2) AS second_places, count(*) FILTER (place = 3) AS third_places
    FROM starts WHERE known_jockey IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY race_year ORDER BY wins DESC, second_places DESC, third_places DESC)::INT
        AS season_rank
    FROM seasons
)
SELECT race_year, jockey_id, season_rank, starts, wins, second_places, third_places, wins / starts AS win_rate,
    (SELECT season_rank FROM ranked p WHERE p.jockey_id = r.jockey_id AND p.race_year = r.race_year - 1)
        AS previous_rank
FROM ranked r
WHERE season_rank <= 10
