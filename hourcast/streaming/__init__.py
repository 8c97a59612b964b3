"""Structured Streaming versions of the hourly fact jobs."""
