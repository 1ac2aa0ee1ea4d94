"""Structured Streaming jobs on the live log. Each can be restarted without losing or duplicating rows."""
