"""Column expression helpers that use only Spark's built-in functions."""
