SELECT bet_type, coalesce(year_text, 'all') AS season, coalesce(code, 'all') AS venue, count(*) AS payouts,
    count(DISTINCT race_id) AS races, sum(yen)::BIGINT AS total_yen, max(yen) AS max_yen,
    median(yen::DOUBLE) AS median_yen, count(*) FILTER (yen >= 10000) AS big_payouts
FROM (SELECT bet_type, race_id, race_id[:4] AS year_text, venue AS code, yen FROM valid_payouts)
GROUP BY bet_type, CUBE (year_text, code)
