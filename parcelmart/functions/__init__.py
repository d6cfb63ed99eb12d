"""Column expressions for the business rules (built-in Spark functions only)."""
