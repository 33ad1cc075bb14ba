"""Marketing attribution and point-in-time features for B2B sales data, on Apache Spark."""

__version__ = "0.1.0"
