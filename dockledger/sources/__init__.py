"""Data sources: Parquet feeds, CSV files, reseller file drops and synthetic sample data."""
