"""Readers and writers for Parquet directories, bulk-load text, databases and versioned tables."""
