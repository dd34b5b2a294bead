"""Structured Streaming jobs that keep the landing zone, cleaned rows and reports current."""
