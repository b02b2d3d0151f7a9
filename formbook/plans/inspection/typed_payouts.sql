SELECT row_id, race_id, race_date, bet_type, combination, yen AS payout_yen FROM payouts
