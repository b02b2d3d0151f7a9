WITH judged AS (
    SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, kind, html,
        CASE WHEN accepted THEN 'accepted' WHEN status = 404 THEN 'not_found' WHEN status IN (403, 429) THEN 'blocked'
            WHEN status IS NULL THEN 'no_response' ELSE 'other' END AS outcome
    FROM captures
)
SELECT hour_start, kind, count(*) AS captures, count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'not_found') AS not_found, count(*) FILTER (outcome = 'blocked') AS blocked,
    count(*) FILTER (outcome = 'no_response') AS no_response, count(*) FILTER (outcome = 'other') AS other_errors,
    coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes, blocked + no_response + other_errors > count(*) / 2 AS alert
FROM judged
GROUP BY hour_start, kind
