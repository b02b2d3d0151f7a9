WITH against_par AS (
    SELECT horse_id, run_date, venue_name, course, seconds,
        median(seconds) OVER (PARTITION BY venue_name, course) AS par_seconds
    FROM horse_histories WHERE venue_name IS NOT NULL AND course IS NOT NULL AND seconds IS NOT NULL
)
SELECT *, median(seconds / par_seconds) OVER (PARTITION BY run_date, venue_name, course[1]) AS track_variant,
    100 * par_seconds * track_variant / seconds AS figure
FROM against_par
