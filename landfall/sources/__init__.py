"""Data I/O: schema definitions, CSV ingestion, table storage and scratch space."""
