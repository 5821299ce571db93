"""Idempotent writers for explicitly named files and partitioned tables."""
