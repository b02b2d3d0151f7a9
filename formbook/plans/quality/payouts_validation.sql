WITH judged AS (
    SELECT *,
        CASE WHEN leg_count IS NULL THEN 'unknown_type' WHEN payout_yen = '発売なし' THEN 'not_sold'
            WHEN legs IS NULL THEN 'bad_legs' WHEN coalesce(yen, 0) <= 0 THEN 'bad_amount'
            WHEN row_id IN (SELECT row_id FROM valid_payouts) THEN 'valid' ELSE 'repeat' END AS verdict,
        if(yen > 0, legs, NULL) AS usable_legs
    FROM payouts
)
SELECT row_id, race_id, bet_type, verdict, usable_legs[1] AS leg1, usable_legs[2] AS leg2, usable_legs[3] AS leg3,
    if(verdict IN ('valid', 'repeat'), yen, NULL) AS payout_yen
FROM judged
