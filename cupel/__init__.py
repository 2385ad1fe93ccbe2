"""Cupel turns raw CSV and NDJSON files into typed, validated tables and reports on their quality."""

__version__ = "0.1.0"
