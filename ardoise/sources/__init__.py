"""Readers and writers for input tables, the raw zone, the file store and SQL databases."""
