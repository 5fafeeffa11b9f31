"""Batch jobs, organized by subject area.

Each job is a function that transforms DataFrames into a DataFrame. Its ``run_<job>(spark, data_dir)`` entry point
runs it on a directory of Parquet source tables, and ``sql/<job>.sql`` gives the equivalent SQL where possible.
"""
