SELECT race_year, bet_type,
    row_number() OVER (PARTITION BY race_year, bet_type ORDER BY yen DESC, race_id, row_id)::INT AS payout_rank,
    race_id, venue_name, combination, yen AS payout_yen
FROM valid_payouts LEFT JOIN venues USING (venue)
QUALIFY payout_rank <= 10
