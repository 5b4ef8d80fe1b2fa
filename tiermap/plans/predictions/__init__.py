"""Models trained on the directory data. Each is evaluated on held-out data."""
