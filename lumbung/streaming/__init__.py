"""Structured Streaming jobs: topic replay, running totals, windows, log sinks."""
