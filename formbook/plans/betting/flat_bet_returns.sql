SELECT played.bet_type, r.popularity, count(*) AS bets, count(v.yen) AS hits,
    coalesce(sum(v.yen), 0)::BIGINT AS returned_yen, returned_yen / (100 * bets) AS return_rate
FROM result_runners r
JOIN (SELECT DISTINCT race_id, bet_type FROM valid_payouts WHERE leg_count = 1) played USING (race_id)
LEFT JOIN valid_payouts v ON v.race_id = r.race_id AND v.bet_type = played.bet_type AND v.legs = [r.horse_no]
WHERE r.started AND r.popularity IS NOT NULL
GROUP BY played.bet_type, r.popularity
