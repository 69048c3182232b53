"""Readers and writers for source tables, CSV files, databases, caches and persisted results."""
