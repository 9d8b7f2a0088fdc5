"""Data quality checks that gate batch publication, and audits that diagnose failures."""
