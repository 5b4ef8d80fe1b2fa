"""Precomputed metrics, rankings and map tiles for the dashboard."""
