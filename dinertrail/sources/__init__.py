"""Readers and writers for external formats: event exports, order extracts, CSV and Parquet tables."""
