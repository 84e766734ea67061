"""Landing: ingestion from the topic into the raw archive."""
