"""Raw data ingestion and table storage."""
