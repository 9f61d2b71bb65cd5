"""Readers and writers for text directories, Parquet tables and versioned tables."""
