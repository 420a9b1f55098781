"""Builders for the Spark SQL expression strings shared across jobs."""
