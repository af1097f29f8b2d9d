"""Column expressions for text, dates, rates, rules and code sets, using only built-in Spark functions."""
