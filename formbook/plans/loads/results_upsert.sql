SELECT row_id, load_id, race_id, race_date, finish, frame_no, horse_no, horse_name, horse_id, sex_age,
    carried_weight, jockey, jockey_id, popularity, win_odds, race_time, margin, passing_order, last_3f,
    trainer, trainer_id, body_weight
FROM typed_results
