SELECT url, kind, race_id, capture_id, strlen(html) AS html_bytes, sha256(coalesce(html, '')) AS digest
FROM captures
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
