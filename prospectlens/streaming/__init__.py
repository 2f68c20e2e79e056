"""Structured Streaming jobs: continuous loads and continuously updated summaries."""
