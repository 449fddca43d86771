"""Continuously maintained aggregates over the line and return streams."""
