SELECT url, kind, race_id, capture_id, fetched_at, status, accepted, strlen(html) AS html_bytes,
    count(*) OVER same_url AS captures, count(DISTINCT if(accepted, html, NULL)) OVER same_url AS versions
FROM captures
WINDOW same_url AS (PARTITION BY url)
QUALIFY row_number() OVER (same_url ORDER BY accepted DESC, fetched_at DESC, capture_id DESC) = 1
