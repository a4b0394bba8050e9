"""Readers and writers for input tables, delivered CSV files, exports and stored tables."""
