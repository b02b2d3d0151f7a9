SELECT race_year, row_id, race_id, row_number() OVER (PARTITION BY race_year ORDER BY race_id, row_id) AS record_no
FROM results
