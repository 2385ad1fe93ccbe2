"""Readers and writers for landing files, stored tables and Parquet extracts."""
