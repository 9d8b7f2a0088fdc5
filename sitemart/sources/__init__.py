"""Readers for Parquet and CSV sources, always using explicit schemas."""
