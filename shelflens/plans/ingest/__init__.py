"""Observation ingestion and checks for source data quality issues that distort reports."""
