"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run with the same ``out_dir``,
stops, and returns the cumulative stored result.
"""
