"""Structured Streaming jobs: continuous import and running counts."""
