"""Data quality checks, business rules and monitors that report problems without modifying data."""
