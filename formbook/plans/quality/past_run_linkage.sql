SELECT p.row_id AS card_row_id, entry_no::INT AS entry_no, run_date,
    s.race_id AS past_race_id, s.row_id AS result_row_id,
    CASE WHEN p.known_horse IS NULL OR run_date IS NULL THEN 'unlinkable' WHEN s.row_id IS NULL THEN 'not_found'
        WHEN coalesce(s.finish, '') = '' OR coalesce(run.finish, '') = '' THEN 'no_finish'
        WHEN s.finish = run.finish THEN 'agree' ELSE 'differ' END AS verdict
FROM printed_runs p LEFT JOIN starts s ON s.known_horse = p.known_horse AND s.race_date = p.run_date
QUALIFY row_number() OVER (PARTITION BY p.row_id, entry_no ORDER BY s.race_id, s.row_id) = 1
