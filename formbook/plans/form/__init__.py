"""Jobs that compute form statistics for horses, jockeys and trainers."""
