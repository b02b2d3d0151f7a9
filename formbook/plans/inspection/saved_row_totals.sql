SELECT 'result_rows' AS saved_table, count(DISTINCT race_id) AS races, count(*) AS row_count FROM results
UNION ALL SELECT 'payout_rows', count(DISTINCT race_id), count(*) FROM payouts
UNION ALL SELECT 'card_rows', count(DISTINCT race_id), count(*) FROM cards
