"""Tests for the LLM training-data operators."""
