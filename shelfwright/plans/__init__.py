"""Batch jobs. Each takes DataFrames, tables or topics and is independent of their storage location."""
