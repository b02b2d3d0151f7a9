SELECT meeting_id, race_date, venue, venue_name,
    row_number() OVER (PARTITION BY venue, race_year ORDER BY race_date)::INT AS meeting_no,
    len(held)::INT AS races, list_max(held) AS last_race_no,
    coalesce(array_to_string([n FOR n IN range(1, list_max(held)) IF NOT list_contains(held, n)], ','), '')
        AS missing_races
FROM (SELECT meeting_id, race_date, race_year, venue, list(DISTINCT race_no) AS held FROM results GROUP BY ALL)
LEFT JOIN venues USING (venue)
