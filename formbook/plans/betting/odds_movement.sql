SELECT r.race_year,
    CASE sign(r.odds - c.odds) WHEN -1 THEN 'shortened' WHEN 1 THEN 'drifted' ELSE 'unchanged' END AS direction,
    count(*) AS runners, count(*) FILTER (r.place = 1) AS wins, median(r.odds / c.odds) AS median_ratio,
    coalesce(sum(r.odds) FILTER (r.place = 1), 0) / count(*) AS return_rate
FROM result_runners r JOIN card_runners c USING (race_id, runner_no)
WHERE r.started AND r.odds IS NOT NULL AND c.odds IS NOT NULL
GROUP BY r.race_year, direction
