"""Writers for CSV exports, clustered fact tables and relational databases."""
