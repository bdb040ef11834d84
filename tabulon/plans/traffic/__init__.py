"""Road-traffic congestion analysis."""
