"""Streaming jobs that keep tables up to date during census data collection."""
