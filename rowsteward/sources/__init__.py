"""I/O for Parquet tables, published versions, dumps, backups and scratch storage."""
