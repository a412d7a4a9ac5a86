"""Structured Streaming jobs: landing, counters, window counts and the recommender."""
