"""Column expressions and the numpy helpers used for vector operations."""
