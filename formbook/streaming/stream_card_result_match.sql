SELECT race_id, runner_no AS horse_no, c.row_id AS card_row_id, r.row_id AS result_row_id,
    c.odds AS card_odds, r.odds AS final_odds, r.place,
    CASE WHEN r.row_id IS NULL THEN 'card_only' WHEN c.row_id IS NULL THEN 'result_only'
        WHEN c.known_horse <> r.known_horse THEN 'id_conflict' ELSE 'matched' END AS match_state
FROM card_runners c FULL JOIN result_runners r USING (race_id, runner_no)
