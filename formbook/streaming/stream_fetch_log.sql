SELECT capture_id, url, fetched_at, status, kind, race_id, accepted FROM captures
