WITH boxes AS (
    SELECT race_id, race_year, box_size, unnest(horses[:box_size]) AS horse_no
    FROM (
        SELECT *, unnest([3, 4, 5]) AS box_size
        FROM (
            SELECT race_id, race_year, list(horse_no ORDER BY odds, horse_no) AS horses
            FROM result_runners WHERE started AND odds IS NOT NULL GROUP BY ALL
        )
    )
    WHERE len(horses) >= box_size
),
picks AS (
    SELECT race_id, a.race_year, box_size, [a.horse_no, b.horse_no] AS legs
    FROM boxes a JOIN boxes b USING (race_id, box_size)
    UNION ALL SELECT race_id, a.race_year, box_size, [a.horse_no, b.horse_no, c.horse_no]
    FROM boxes a JOIN boxes b USING (race_id, box_size) JOIN boxes c USING (race_id, box_size)
),
bought AS (
    SELECT picks.*, bet_type
    FROM picks JOIN (SELECT DISTINCT race_id, bet_type, leg_count, ordered FROM valid_payouts) USING (race_id)
    WHERE bet_type <> '枠連' AND len(legs) = leg_count AND list_unique(legs) = leg_count
        AND (ordered OR legs = list_sort(legs))
)
SELECT bought.race_year, bet_type, box_size, count(DISTINCT race_id) AS races, count(*) AS tickets,
    count(yen) AS hits, coalesce(sum(yen), 0)::BIGINT AS returned_yen, returned_yen / (100 * tickets) AS return_rate
FROM bought LEFT JOIN valid_payouts USING (race_id, bet_type, legs)
GROUP BY bought.race_year, bet_type, box_size
