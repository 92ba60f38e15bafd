"""Reusable DataFrame transformations for building jobs.

The few functions that run in Python workers are nested and depend only on NumPy and Arrow. They are
therefore serialized with the job, so executors do not need this package installed.
"""
