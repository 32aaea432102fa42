"""Structured Streaming jobs: current order state, late-tolerant visit counts, live log error counts."""
