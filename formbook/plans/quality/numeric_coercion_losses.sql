WITH cells AS (
    SELECT race_id, (SELECT count(*) FROM results) AS total,
        unnest(['frame_no', 'horse_no', 'popularity', 'carried_weight', 'win_odds', 'last_3f']) AS column_name,
        unnest([frame_no, horse_no, popularity, carried_weight, win_odds, last_3f]) AS raw_value
    FROM results
    UNION ALL SELECT race_id, (SELECT count(*) FROM payouts), 'payout_yen', payout_yen FROM payouts
)
SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT race_id) AS races,
    min(race_id) AS first_race_id, count(*) / min(total) AS share
FROM cells JOIN readings ON text = raw_value
WHERE raw_value <> '' AND CASE WHEN column_name = 'payout_yen' THEN yen IS NULL
    WHEN column_name IN ('frame_no', 'horse_no', 'popularity') THEN whole IS NULL ELSE number IS NULL END
GROUP BY column_name, raw_value
