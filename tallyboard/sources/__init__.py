"""Definitions of the product's operational tables, and readers for their input formats."""
