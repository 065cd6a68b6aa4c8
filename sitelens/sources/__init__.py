"""Readers and sinks: registry Parquet, CSV and ZIP scans, captured text, versioned publishing."""
