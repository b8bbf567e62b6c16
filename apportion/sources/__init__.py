"""Readers and writers for Parquet folders, the store, CSV files and relational databases."""
