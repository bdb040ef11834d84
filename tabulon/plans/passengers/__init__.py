"""Passenger outcome analysis: features, gap filling, statistics and the survival model."""
