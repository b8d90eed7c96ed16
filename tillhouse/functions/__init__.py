"""Column expressions that implement business rules using only built-in Spark functions."""
