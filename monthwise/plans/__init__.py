"""Batch jobs. Each takes a SparkSession and a table ``source``, and returns a DataFrame."""
