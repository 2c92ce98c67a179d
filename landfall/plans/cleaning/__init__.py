"""Ingestion and cleaning of customer extracts."""
