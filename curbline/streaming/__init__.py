"""Structured Streaming jobs whose output stays correct despite restarts and late data."""
