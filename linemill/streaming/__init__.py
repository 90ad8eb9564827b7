"""Restartable Structured Streaming jobs with progress kept in a checkpoint."""
