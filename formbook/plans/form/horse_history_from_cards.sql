SELECT * FROM horse_histories
