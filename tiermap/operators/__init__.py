"""General-purpose DataFrame operators that tolerate data skew from hot keys or hotspots."""
