"""Duplicate detection and entity resolution for business listings."""
