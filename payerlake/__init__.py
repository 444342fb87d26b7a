"""A medical claims warehouse on Spark that builds an audited star schema and reports from landed CSV files."""

__version__ = "0.1.0"
