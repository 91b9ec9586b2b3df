"""Structured Streaming versions of the rollup, the late set, load counts and dispatch."""
