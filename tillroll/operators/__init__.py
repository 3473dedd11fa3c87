"""Reusable multi-table operators: the fan-out-free mart joins, data profiling,
quarantine splits, streaming-friendly sketches and table sinks."""
