"""Diagnostic jobs that expose each pipeline stage, from crawl request to output row, for debugging missing data."""
