WITH race_days AS (SELECT DISTINCT known_trainer, race_date FROM starts),
seen AS (
    SELECT d.*, d.race_date - s.race_date AS days_ago, won FROM race_days d JOIN starts s USING (known_trainer)
)
SELECT known_trainer AS trainer_id, race_date,
    count(*) FILTER (days_ago = 0) AS starts, count(*) FILTER (days_ago = 0 AND won) AS wins,
    count(*) FILTER (days_ago BETWEEN 1 AND 90) AS recent_starts,
    count(*) FILTER (days_ago BETWEEN 1 AND 90 AND won) AS recent_wins,
    avg(won::INT) FILTER (days_ago BETWEEN 1 AND 90) AS recent_win_rate,
    avg(won::INT) FILTER (days_ago > 0) AS career_win_rate
FROM seen
GROUP BY known_trainer, race_date
