"""Structured Streaming jobs over the fetched scoreboard responses."""
