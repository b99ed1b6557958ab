"""Whole jobs over a data folder, and DuckDB check queries for them."""
