"""Jobs that compute approximate aggregates from mergeable sketches."""
