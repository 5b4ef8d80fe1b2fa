"""The daily refresh pipeline and its stages: landing, loading, publishing, exporting and backfilling."""
