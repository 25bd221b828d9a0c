"""Structured Streaming jobs: continuous intake and running reports."""
