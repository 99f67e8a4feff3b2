"""Structured Streaming jobs over the service logs (exposures, conversions, latency, requests)."""
