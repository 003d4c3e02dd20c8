"""Column expressions for cases where Spark's built-in functions differ from standard SQL."""
