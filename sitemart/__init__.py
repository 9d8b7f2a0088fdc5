"""Spark pipeline from raw construction-site records to a quality-gated star schema and reports."""
