"""Readers for the input tables, folders of page files, and CSV exports from previous runs."""
