"""Data profiling for an export: missing values, volumes, distributions and approximate aggregates."""
