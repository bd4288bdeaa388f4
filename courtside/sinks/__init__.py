"""Writers for Parquet tables and published JSON."""
