"""Readers and writers for raw feeds, CSV, relational databases and the warehouse."""
