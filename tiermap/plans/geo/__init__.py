"""Geospatial analysis of providers: proximity, markets, postal areas and location changes."""
