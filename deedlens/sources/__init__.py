"""Readers and writers: Parquet tables, CSV files, raw deliveries and versioned tables."""
