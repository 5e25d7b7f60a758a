"""Readers: landed tables, sheet CSV files and the lookup CSV."""
