"""Writers for Parquet tables and spreadsheet-ready CSV files."""
