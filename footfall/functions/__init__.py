"""Column expressions: time keys, validity rules and typed values of raw lines."""
