"""The directory model: current and point-in-time views of providers with their latest rating, tier and location."""
