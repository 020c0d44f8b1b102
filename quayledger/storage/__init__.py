"""Output storage: working directories, Parquet layouts and tables with atomic commits."""
