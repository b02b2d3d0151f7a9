WITH read AS (
    SELECT *, coalesce(carried_weight[1] IN ('▲', '△', '☆'), false) AS apprentice,
        CASE WHEN regexp_full_match(passing_order, '[0-9]{1,2}([ -][0-9]{1,2})*')
            THEN regexp_extract_all(passing_order, '[0-9]+')::INT[] END AS corners,
        CASE WHEN regexp_full_match(body_weight, '[0-9]{3}(\([+-]?[0-9]{1,3}\))?') THEN body_weight END AS weighed
    FROM results
)
SELECT row_id, race_id,
    CASE WHEN place IS NOT NULL THEN 'placed' WHEN finish = '取消' THEN 'scratched'
        WHEN finish = '除外' THEN 'excluded' WHEN finish = '中止' THEN 'pulled_up'
        WHEN finish = '失格' THEN 'disqualified' ELSE 'other' END AS outcome,
    place, if(age IS NULL, NULL, sex_age[1]) AS sex, age, apprentice,
    (SELECT number FROM readings WHERE text = if(apprentice, carried_weight[2:], carried_weight)) AS carried_kg,
    seconds, corners[1] AS first_position, corners[-1] AS last_position,
    weighed[:3]::INT AS body_kg, try_cast(trim(weighed[4:], '()') AS INT) AS body_change
FROM read
