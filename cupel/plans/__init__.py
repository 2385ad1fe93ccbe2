"""Batch jobs that compose operators to read, validate and write lakehouse tables."""
