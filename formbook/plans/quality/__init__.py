"""Data quality jobs that detect missing, inconsistent and invalid data."""
