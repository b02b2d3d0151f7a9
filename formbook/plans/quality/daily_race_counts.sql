SELECT race_date,
    count(*) FILTER (r > 0) AS result_races, count(*) FILTER (p > 0) AS payout_races,
    count(*) FILTER (c > 0) AS card_races, count(*) FILTER (r > 0 AND p > 0 AND c > 0) AS complete_races,
    sum(r)::BIGINT AS result_count, sum(p)::BIGINT AS payout_count, sum(c)::BIGINT AS card_count
FROM (
    SELECT race_date,
        (SELECT count(*) FROM results WHERE race_id = races.race_id) AS r,
        (SELECT count(*) FROM payouts WHERE race_id = races.race_id) AS p,
        (SELECT count(*) FROM cards WHERE race_id = races.race_id) AS c
    FROM races
)
WHERE r + p + c > 0
GROUP BY race_date
