"""Job feed ingestion: select boards from the registry, fetch their feeds and flatten them into Bronze records."""
