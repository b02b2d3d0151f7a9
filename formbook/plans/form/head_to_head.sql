SELECT a.horse_id AS horse_a, b.horse_id AS horse_b, count(*)::INT AS races,
    (count(*) FILTER (a.place < b.place))::INT AS a_ahead, (count(*) FILTER (a.place > b.place))::INT AS b_ahead,
    (count(*) FILTER (a.place = b.place))::INT AS dead_heats, max(race_id) AS last_race_id
FROM placings a JOIN placings b USING (race_id)
WHERE a.horse_id < b.horse_id
GROUP BY horse_a, horse_b
HAVING count(*) > 1
