"""Readers and writers for text and CSV files, Parquet tables, saved models and upsert tables."""
