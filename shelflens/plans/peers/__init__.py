"""Competitor benchmarks and graph analysis based on peer lists."""
