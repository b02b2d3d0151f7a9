WITH margins AS (
    SELECT row_id, race_id, place,
        CASE WHEN row_number() OVER (PARTITION BY race_id ORDER BY place, row_id) = 1 OR margin = '同着' THEN 0
            WHEN margin = 'ハナ' THEN 0.05 WHEN margin = 'アタマ' THEN 0.15
            WHEN margin = 'クビ' THEN 0.25 WHEN margin = '大差' THEN 12
            WHEN regexp_full_match(margin, '[0-9]{1,2}') THEN margin::DOUBLE
            WHEN regexp_full_match(margin, '[1-9]/[1-9]') THEN margin[1]::INT / margin[3]::INT
            WHEN regexp_full_match(margin, '[0-9]{1,2} [1-9]/[1-9]')
                THEN margin[:-5]::INT + margin[-3]::INT / margin[-1]::INT
        END AS margin_lengths
    FROM results WHERE place IS NOT NULL
)
SELECT *, if(count(margin_lengths) OVER so_far = count(*) OVER so_far, sum(margin_lengths) OVER so_far, NULL)
    AS lengths_behind
FROM margins
WINDOW so_far AS (PARTITION BY race_id ORDER BY place, row_id)
