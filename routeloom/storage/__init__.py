"""The storage layer: Parquet tables with atomic writes."""
