SELECT request_id, race_id, race_date, venue, race_no, url,
    row_number() OVER (PARTITION BY request_id ORDER BY race_date, list_position(codes, venue), race_no) AS fetch_no
FROM request_races
