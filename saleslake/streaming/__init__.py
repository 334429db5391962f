"""Structured Streaming ingest of the main feed into bronze, silver, gold KPIs and audit counts."""
