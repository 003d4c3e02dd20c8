"""Table maintenance, integrity checks and relational reports for Parquet, built on PySpark."""

__version__ = "0.1.0"
