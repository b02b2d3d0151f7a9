SELECT c.race_id, c.runner_no AS horse_no, c.horse_id, c.odds AS card_odds,
    (SELECT count(*) FROM printed_runs p WHERE p.row_id = c.row_id)::INT AS past_count,
    (SELECT count(*) FROM printed_runs p WHERE p.row_id = c.row_id AND p.place = 1)::INT AS past_wins,
    (SELECT avg(p.place) FROM printed_runs p WHERE p.row_id = c.row_id) AS mean_past_place,
    (c.race_date - (SELECT max(run_date) FROM printed_runs p WHERE p.row_id = c.row_id))::INT AS days_off,
    r.row_id IS NOT NULL AS has_result, r.place, r.odds AS final_odds,
    (SELECT max(if(legs[1] = c.runner_no, yen, 0)) FROM valid_payouts v
        WHERE v.race_id = c.race_id AND bet_type = '単勝') AS win_yen,
    (SELECT max(if(legs[1] = c.runner_no, yen, 0)) FROM valid_payouts v
        WHERE v.race_id = c.race_id AND bet_type = '複勝') AS show_yen
FROM card_runners c LEFT JOIN result_runners r ON r.race_id = c.race_id AND r.runner_no = c.runner_no
