-- The terms that the jobs' SQL is written in, for DuckDB over views named after the input tables.
-- They are stated in the plainest way, with no regard for scale.
WITH
captures_by_url AS (
    SELECT DISTINCT *, regexp_extract(
        url, '^https://races\.example/db/race/([0-9]{12})/(|raceresult\.html|umabashira\.html)$', ['key', 'page']
    ) AS parts
    FROM race_pages
),
races AS (
    SELECT *, year(race_date)::INT AS race_year
    FROM (
        SELECT race_id, try_strptime(race_id[:8], '%Y%m%d')::DATE AS race_date, race_id[:10] AS meeting_id,
            race_id[9:10] AS venue, try_cast(race_id[11:] AS INT) AS race_no
        FROM (
            SELECT race_id FROM result_rows UNION SELECT race_id FROM payout_rows
            UNION SELECT race_id FROM card_rows UNION SELECT parts.key FROM captures_by_url
        )
    )
    WHERE regexp_full_match(race_id, '[0-9]{12}') AND year(race_date) > 0
        AND venue BETWEEN '01' AND '10' AND race_no BETWEEN 1 AND 12
),
captures AS (
    SELECT c.* EXCLUDE (parts), races.*,
        CASE WHEN race_id IS NULL THEN 'other' WHEN parts.page = '' THEN 'root'
            WHEN parts.page = 'raceresult.html' THEN 'result' ELSE 'card' END AS kind,
        coalesce(if(kind = 'root', status = 200, status < 400 OR status > 599), false) AS accepted
    FROM captures_by_url c LEFT JOIN races ON race_id = parts.key
),
request_days AS (
    SELECT request_id, dataset, coalesce(venue_codes, [printf('%02d', code) FOR code IN range(1, 11)]) AS codes,
        unnest(generate_series(
            try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY
        ))::DATE AS race_date
    FROM crawl_requests
    WHERE dataset IN ('named', 'results', 'payouts', 'cards')
        AND regexp_full_match(start_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')
),
request_races AS (
    SELECT *, strftime(race_date, '%Y%m%d') || venue || printf('%02d', race_no) AS race_id,
        'https://races.example/db/race/' || race_id || '/'
            || CASE dataset WHEN 'named' THEN '' WHEN 'cards' THEN 'umabashira.html' ELSE 'raceresult.html' END AS url
    FROM (
        SELECT *, unnest(range(1, 13))::INT AS race_no
        FROM (SELECT DISTINCT *, unnest(codes) AS venue FROM request_days)
    )
    WHERE regexp_full_match(venue, '0[1-9]|10')
),
readings AS (
    SELECT text,
        CASE WHEN regexp_full_match(text, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
        if(number = floor(number), try_cast(number AS BIGINT), NULL) AS yen,
        try_cast(yen AS INT) AS whole,
        if(whole >= 1, whole, NULL) AS place,
        if(number >= 1, number, NULL) AS odds,
        if(regexp_full_match(text, '[0-9]+'), text, NULL) AS known,
        CASE WHEN regexp_full_match(text, '([0-9]:)?[0-5][0-9]\.[0-9]')
            THEN nullif(if(len(text) = 6, text[1]::INT * 60, 0) + text[-4:]::DECIMAL(4, 1), 0)::DOUBLE END AS seconds,
        nullif(regexp_replace(
            split_part(text, '(', 1), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'
        ), '') AS base_name,
        CASE WHEN regexp_full_match(text, '[牡牝セ][0-9]{1,2}') THEN text[2:]::INT END AS age
    FROM (
        SELECT unnest([finish, frame_no, horse_no, horse_name, horse_id, sex_age, carried_weight, carried_weight[2:],
            jockey_id, popularity, win_odds, race_time, last_3f, trainer_id]) AS text FROM result_rows
        UNION SELECT payout_yen FROM payout_rows
        UNION SELECT unnest([horse_no, horse_name, horse_id, sex_age, win_odds]) FROM card_rows
        UNION SELECT unnest([run.finish, run.race_time, run.last_3f])
            FROM (SELECT unnest(past_runs) AS run FROM card_rows)
    )
),
results AS (
    SELECT r.* EXCLUDE (race_id, race_date), races.*,
        (SELECT place FROM readings WHERE text = r.finish) AS place,
        (SELECT odds FROM readings WHERE text = r.win_odds) AS odds,
        (SELECT seconds FROM readings WHERE text = r.race_time) AS seconds,
        (SELECT whole FROM readings WHERE text = r.horse_no) AS runner_no,
        (SELECT base_name FROM readings WHERE text = r.horse_name) AS base_name,
        (SELECT age FROM readings WHERE text = r.sex_age) AS age,
        (SELECT known FROM readings WHERE text = r.horse_id) AS known_horse,
        (SELECT known FROM readings WHERE text = r.jockey_id) AS known_jockey,
        (SELECT known FROM readings WHERE text = r.trainer_id) AS known_trainer,
        coalesce(finish, '') NOT IN ('取消', '除外') AS started
    FROM (SELECT DISTINCT * FROM result_rows QUALIFY load_id = max(load_id) OVER (PARTITION BY race_id)) r
    JOIN races USING (race_id)
),
typed_results AS (
    SELECT * REPLACE (
        (SELECT whole FROM readings WHERE text = r.frame_no) AS frame_no,
        runner_no AS horse_no,
        (SELECT number FROM readings WHERE text = r.carried_weight) AS carried_weight,
        (SELECT whole FROM readings WHERE text = r.popularity) AS popularity,
        (SELECT number FROM readings WHERE text = r.win_odds) AS win_odds,
        (SELECT number FROM readings WHERE text = r.last_3f) AS last_3f
    )
    FROM results r
),
starts AS (SELECT *, coalesce(place = 1, false) AS won FROM results WHERE started),
priced_starts AS (
    SELECT *, 1 / odds / sum(1 / odds) OVER (PARTITION BY race_id) AS chance FROM starts WHERE odds IS NOT NULL
),
result_runners AS (
    SELECT * FROM typed_results WHERE runner_no IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY race_id, runner_no)
),
placings AS (
    SELECT race_id, race_year, known_horse AS horse_id, min(place) AS place
    FROM results WHERE known_horse IS NOT NULL AND place IS NOT NULL GROUP BY ALL
),
cards AS (
    SELECT c.* EXCLUDE (race_id, race_date), races.*,
        (SELECT odds FROM readings WHERE text = c.win_odds) AS odds,
        (SELECT whole FROM readings WHERE text = c.horse_no) AS runner_no,
        (SELECT base_name FROM readings WHERE text = c.horse_name) AS base_name,
        (SELECT age FROM readings WHERE text = c.sex_age) AS age,
        (SELECT known FROM readings WHERE text = c.horse_id) AS known_horse
    FROM (SELECT DISTINCT * FROM card_rows QUALIFY load_id = max(load_id) OVER (PARTITION BY race_id)) c
    JOIN races USING (race_id)
),
card_runners AS (
    SELECT * FROM cards WHERE runner_no IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY race_id, runner_no)
),
printed_runs AS (
    SELECT * EXCLUDE (printed_day), if(printed_day < race_date, printed_day, NULL) AS run_date,
        (SELECT place FROM readings WHERE text = run.finish) AS place
    FROM (
        SELECT *, CASE WHEN regexp_full_match(run.date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN try_strptime(
            (race_year - (race_year - run.date[:2]::INT) % 100) || run.date[3:], '%Y/%m/%d'
        )::DATE END AS printed_day
        FROM (
            SELECT row_id, race_id, race_date, race_year, known_horse,
                unnest(past_runs) AS run, generate_subscripts(past_runs, 1) AS entry_no
            FROM cards
        )
        WHERE run IS NOT NULL
    )
),
horse_histories AS (
    SELECT known_horse AS horse_id, run_date, nullif(regexp_replace(run.meeting, '[0-9]', '', 'g'), '') AS venue_name,
        nullif(run.course, '') AS course, place,
        (SELECT seconds FROM readings WHERE text = run.race_time) AS seconds,
        (SELECT number FROM readings WHERE text = run.last_3f) AS last_3f,
        count(*) OVER same_run AS sightings, count(DISTINCT nullif(run.finish, '')) OVER same_run > 1 AS finish_conflict
    FROM printed_runs WHERE known_horse IS NOT NULL AND run_date IS NOT NULL
    WINDOW same_run AS (PARTITION BY known_horse, run_date)
    QUALIFY row_number() OVER (same_run ORDER BY race_id DESC, row_id, entry_no) = 1
),
bet_types (bet_type, leg_count, ordered) AS (
    VALUES ('単勝', 1, false), ('複勝', 1, false), ('枠連', 2, false), ('馬連', 2, false),
        ('ワイド', 2, false), ('馬単', 2, true), ('3連複', 3, false), ('3連単', 3, true)
),
payouts AS (
    SELECT *, CASE WHEN len(numbers) = leg_count AND (bet_type = '枠連' OR list_unique(numbers) = leg_count)
        THEN if(ordered, numbers, list_sort(numbers)) END AS legs
    FROM (
        SELECT p.* EXCLUDE (race_id, race_date), races.*, leg_count, ordered,
            (SELECT yen FROM readings WHERE text = p.payout_yen) AS yen,
            CASE WHEN regexp_full_match(combination, '[0-9]{1,2}(-[0-9]{1,2})*')
                THEN string_split(combination, '-')::INT[] END AS numbers
        FROM (SELECT DISTINCT * FROM payout_rows QUALIFY load_id = max(load_id) OVER (PARTITION BY race_id)) p
        JOIN races USING (race_id) LEFT JOIN bet_types USING (bet_type)
    )
),
valid_payouts AS (
    SELECT * FROM payouts WHERE legs IS NOT NULL AND yen > 0
    QUALIFY row_id = min(row_id) OVER (PARTITION BY race_id, bet_type, legs)
)
