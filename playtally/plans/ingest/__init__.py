"""Feed ingestion: validate rows, quarantine invalid ones and merge changes into stored tables."""
