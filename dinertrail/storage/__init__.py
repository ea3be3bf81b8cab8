"""Conventions for Parquet folders that make writes atomic and safe to retry."""
