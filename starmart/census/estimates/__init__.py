"""Approximate statistics for planning a model or load without the cost of exact queries."""
