WITH closing AS (
    SELECT * FROM odds_boards JOIN bet_types USING (bet_type)
    WHERE minutes_to_off >= 0 AND leg_count > 1 AND bet_type <> '枠連'
    QUALIFY row_number() OVER (PARTITION BY race_id, bet_type ORDER BY minutes_to_off, board_id DESC) = 1
), quoted AS (
    SELECT race_id, bet_type, leg_count, ordered, quote_no,
        CASE WHEN regexp_full_match(quote.combination, '[0-9]{1,2}(-[0-9]{1,2})*')
            THEN string_split(quote.combination, '-')::INT[] END AS numbers,
        CASE WHEN regexp_full_match(quote.odds, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN try_cast(quote.odds AS DOUBLE) END AS odds
    FROM (SELECT *, unnest(quotes) AS quote, generate_subscripts(quotes, 1) AS quote_no FROM closing)
), priced AS (
    SELECT race_id, bet_type, if(ordered, numbers, list_sort(numbers)) AS legs, arg_min(odds, quote_no) AS odds
    FROM quoted WHERE len(numbers) = leg_count AND list_unique(numbers) = leg_count AND odds >= 1 AND isfinite(odds)
    GROUP BY ALL
)
SELECT bet_type, list_max([lowest FOR lowest IN [1, 3, 10, 30, 100, 300, 1000] IF lowest <= odds]) AS odds_from,
    count(*) AS tickets, count(yen) AS hits, sum(coalesce(yen, 0))::BIGINT AS returned_yen,
    sum(if(yen IS NULL, 0, odds * 100)) AS promised_yen, avg(coalesce(yen, 0)) / 100 AS return_rate
FROM priced LEFT JOIN valid_payouts USING (race_id, bet_type, legs)
WHERE race_id || bet_type IN (SELECT race_id || bet_type FROM valid_payouts)
GROUP BY 1, 2
