"""Jobs that export CSV files and load earlier exports back into tables."""
