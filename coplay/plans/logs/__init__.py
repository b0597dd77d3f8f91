"""Game log ingestion, decoding and validation."""
