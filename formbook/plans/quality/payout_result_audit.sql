WITH paid AS (SELECT race_id, legs[1] AS horse_no, yen FROM valid_payouts WHERE bet_type = '単勝'),
audited AS (SELECT race_id, horse_no FROM paid UNION SELECT race_id, horse_no FROM result_runners WHERE place = 1)
SELECT race_id, horse_no, odds AS win_odds, yen AS payout_yen,
    CASE WHEN yen IS NULL THEN 'unpaid' WHEN place IS DISTINCT FROM 1 THEN 'not_winner'
        WHEN count(*) FILTER (place = 1) OVER (PARTITION BY race_id) > 1 THEN 'dead_heat'
        WHEN odds IS NULL THEN 'no_odds' WHEN abs(yen - 100 * odds) <= 5 + 1e-7 THEN 'ok'
        ELSE 'wrong_amount' END AS verdict
FROM audited LEFT JOIN paid USING (race_id, horse_no) LEFT JOIN result_runners USING (race_id, horse_no)
WHERE race_id IN (SELECT race_id FROM results INTERSECT SELECT race_id FROM payouts)
