SELECT capture_id, url, fetched_at, status, kind, race_id, accepted, strlen(html) AS html_bytes FROM captures
