"""Column expressions for text parsing, file naming and return calculations."""
