"""Column expressions and skew-tolerant DataFrame operations."""
