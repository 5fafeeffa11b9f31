"""Listing-level stock-out and price histories."""
