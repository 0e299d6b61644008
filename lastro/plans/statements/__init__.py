"""Income statement ingestion, cleaning and reporting."""
