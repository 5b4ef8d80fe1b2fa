"""Time series analysis of the rating history: tier changes, trends, anomalies and approximate aggregates."""
