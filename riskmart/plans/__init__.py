"""Batch jobs.

Every job takes a SparkSession and the raw data directory and returns its result as a DataFrame.
Jobs that write output also take ``out_dir``, the root of a
:class:`riskmart.sources.workspace.Workspace`.
"""
