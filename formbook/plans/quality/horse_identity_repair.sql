WITH RECURSIVE sighted AS (
    SELECT 'results' AS dataset, row_id, race_id, known_horse, base_name, race_year - age AS born FROM results
    UNION ALL SELECT 'cards', row_id, race_id, known_horse, base_name, race_year - age FROM cards
),
links AS (
    SELECT a.dataset, a.row_id, b.dataset AS to_dataset, b.row_id AS to_row_id
    FROM sighted a JOIN sighted b USING (known_horse)
    UNION SELECT a.dataset, a.row_id, b.dataset, b.row_id FROM sighted a JOIN sighted b USING (base_name, born)
),
reached AS (
    SELECT dataset AS from_dataset, row_id AS from_row_id, race_id, dataset, row_id
    FROM sighted WHERE known_horse IS NULL
    UNION SELECT from_dataset, from_row_id, race_id, to_dataset, to_row_id
    FROM reached JOIN links USING (dataset, row_id)
)
SELECT from_dataset AS dataset, from_row_id AS row_id, reached.race_id, count(*) AS group_rows,
    count(DISTINCT known_horse)::INT AS known_ids, if(known_ids = 1, min(known_horse), NULL) AS repaired_id
FROM reached JOIN sighted USING (dataset, row_id)
GROUP BY from_dataset, from_row_id, reached.race_id
