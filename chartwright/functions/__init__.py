"""Column expressions: they take columns, return columns and never start a job."""
