WITH drawn AS (
    SELECT venue, won, (SELECT whole FROM readings WHERE text = frame_no) AS frame,
        avg(won::INT) OVER (PARTITION BY race_id) AS fair_share
    FROM starts
)
SELECT venue, frame AS frame_no, venue_name, count(*) AS starts, count(*) FILTER (won) AS wins,
    sum(fair_share) AS expected_wins, wins / nullif(expected_wins, 0) AS impact
FROM drawn LEFT JOIN venues USING (venue)
WHERE frame BETWEEN 1 AND 8
GROUP BY venue, frame, venue_name
