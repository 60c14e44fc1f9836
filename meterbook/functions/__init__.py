"""Column expressions for strings, timestamps and names, using only Spark built-in functions."""
