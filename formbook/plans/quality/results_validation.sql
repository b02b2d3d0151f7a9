WITH judged AS (
    SELECT *,
        (SELECT count(*) FROM results o WHERE o.race_id = r.race_id AND o.runner_no = r.runner_no) AS same_number,
        (SELECT count(*) FROM results o WHERE o.race_id = r.race_id AND o.place < r.place) AS ahead,
        EXISTS (FROM results o WHERE o.race_id = r.race_id AND o.place < r.place AND o.seconds > r.seconds) AS inverted
    FROM results r
)
SELECT race_id, count(*)::INT AS row_count, (count(*) FILTER (place = 1))::INT AS winners,
    (count(*) FILTER (same_number <> 1))::INT AS bad_horse_nos,
    (count(*) FILTER (known_horse IS NULL OR known_jockey IS NULL OR known_trainer IS NULL))::INT AS unknown_ids,
    (count(*) FILTER (place <> ahead + 1))::INT AS bad_places,
    (count(*) FILTER (inverted))::INT AS time_inversions,
    winners > 0 AND bad_horse_nos + bad_places + time_inversions = 0 AS passed
FROM judged
GROUP BY race_id
