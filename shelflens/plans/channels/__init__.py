"""Channel- and market-level profiles, built from aggregates that stay small at any data volume."""
