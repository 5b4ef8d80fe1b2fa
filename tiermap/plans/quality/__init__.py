"""Data quality: validation of raw archives and profiling of ingested tables."""
