"""Batch jobs. Each takes a SparkSession and the fleet's data directory and returns a DataFrame."""
