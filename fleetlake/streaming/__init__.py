"""Structured Streaming jobs over the game logs."""
