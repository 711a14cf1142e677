"""Readers for text files, lookups and Parquet tables."""
