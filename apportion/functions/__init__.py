"""Column expressions for money, dates and raw feed strings."""
