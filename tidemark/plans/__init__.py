"""Scheduled jobs and reports built from the operators.

Every job takes a SparkSession and the folder that holds the source tables,
and returns a DataFrame.  Multi-run jobs persist each run under the
session's checkpoint folder (see ``tidemark.sources.state``) and resume
from the last committed run.
"""
