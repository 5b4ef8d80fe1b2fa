"""I/O for files, catalog tables and the places service."""
