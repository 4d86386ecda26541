"""Structured Streaming queries for the load and its derived outputs. Restarts neither lose nor duplicate rows."""
