"""Spark jobs for product listings: loading, price scoring, indexing and text similarity."""

__version__ = "0.1.0"
