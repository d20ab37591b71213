"""Structured Streaming jobs that update tables as offers, files and scoring events arrive."""
