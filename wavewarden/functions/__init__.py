"""Column expressions for parsing, rounding and validating individual values."""
