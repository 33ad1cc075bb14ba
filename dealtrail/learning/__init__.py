"""Machine learning models for lead scoring, churn risk and data-driven channel attribution."""
