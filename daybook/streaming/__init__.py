"""Structured Streaming jobs. All of them retain late data and resume from their checkpoints."""
