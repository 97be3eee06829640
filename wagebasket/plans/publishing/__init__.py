"""Ingest the sources and publish the study as catalog tables and views for SQL users."""
