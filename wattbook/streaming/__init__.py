"""Structured Streaming jobs that merge incoming data into stored tables and files."""
