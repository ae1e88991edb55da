"""Column expressions for parsing log text, using only built-in Spark functions."""
