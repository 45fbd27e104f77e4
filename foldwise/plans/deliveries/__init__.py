"""CSV ingestion: typed loading with quarantine of invalid records, and schema inference."""
