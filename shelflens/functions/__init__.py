"""Spark SQL expression builders. They take and return SQL strings, so they can be composed."""
