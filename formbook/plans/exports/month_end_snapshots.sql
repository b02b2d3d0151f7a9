WITH month_ends AS (
    SELECT race_year, last_day(make_date(race_year, unnest(range(first_month, 13)), 1)) AS month_end
    FROM (SELECT race_year, month(min(race_date)) AS first_month FROM results GROUP BY race_year)
)
SELECT month_end, count(DISTINCT race_id) AS races, count(*) AS row_count,
    count(*) FILTER (last_day(race_date) = month_end) AS new_rows, max(race_id) AS last_race_id
FROM month_ends JOIN results USING (race_year)
WHERE race_date <= month_end
GROUP BY month_end
