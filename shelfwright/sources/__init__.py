"""Data sources and sinks: exports, tables, topics and services."""
