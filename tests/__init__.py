"""Tests for shelflens. TEST_DATA_DIR must point to the directory containing the sample datasets."""
