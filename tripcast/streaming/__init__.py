"""Structured Streaming jobs: continuous cleaning, hourly zone counts, weather
upserts and request scoring, each restartable from its checkpoint."""
