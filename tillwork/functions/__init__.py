"""Column expressions for amounts, dates, text and raw values, based on built-in Spark functions."""
