"""Structured Streaming jobs over the traffic and air-quality feeds."""
