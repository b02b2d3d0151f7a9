"""Jobs that backfill and incrementally update stored tables."""
