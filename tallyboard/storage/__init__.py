"""Storage for Parquet tables with atomic commits, organised by layer and target."""
