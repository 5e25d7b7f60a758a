"""Column expressions: built-in Spark functions composed for catalogue text."""
