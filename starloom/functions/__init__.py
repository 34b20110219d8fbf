"""Column expressions for the cleansing rules, using only built-in Spark functions."""
