"""Output sinks: fault-tolerant result tables and a bucketed layout for fast joins."""
