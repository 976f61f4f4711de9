"""Column expressions for amounts, timestamps, JSON values, and validation and alert rules."""
