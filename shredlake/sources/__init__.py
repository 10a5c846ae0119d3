"""Inputs: stored Parquet tables, delivered document rows and whole UTF-16 collection files."""
