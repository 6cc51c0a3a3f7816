"""Data quality: declarative model assertions and raw input checks."""
