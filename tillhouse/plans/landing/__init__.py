"""Ingest source CSV files as typed raw records."""
