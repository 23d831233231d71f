"""Cardiac-risk scoring and reporting on Spark: ingest, train, score in batch or as a stream, report."""

__version__ = "0.1.0"
