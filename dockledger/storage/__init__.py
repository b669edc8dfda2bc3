"""Output storage: Parquet tables and CSV files on any file system Spark supports."""
