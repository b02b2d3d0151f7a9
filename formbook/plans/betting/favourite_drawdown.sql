WITH favourites AS (
    SELECT race_id, first(horse_no ORDER BY odds, horse_no) AS horse_no
    FROM result_runners WHERE started AND odds IS NOT NULL GROUP BY race_id
),
bets AS (
    SELECT race_id, horse_no, max(if(legs[1] = horse_no, yen, 0)) - 100 AS profit_yen
    FROM favourites JOIN valid_payouts USING (race_id) WHERE bet_type = '単勝' GROUP BY race_id, horse_no
),
balances AS (
    SELECT race_id, row_number() OVER (ORDER BY race_id) AS bet_no, horse_no, profit_yen,
        sum(profit_yen) OVER (ORDER BY race_id)::BIGINT AS balance_yen
    FROM bets
)
SELECT *, greatest(0, max(balance_yen) OVER (ORDER BY race_id)) - balance_yen AS drawdown_yen FROM balances
