"""Data sources and sinks: landing-zone CSV files, Parquet datasets and tables, and SQL databases."""
