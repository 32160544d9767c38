"""Column expressions for log fields, using only Spark's built-in functions."""
