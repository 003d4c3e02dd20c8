"""Incremental updates of database tables from streams, with exactly-once semantics."""
