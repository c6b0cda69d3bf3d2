"""Shared utilities for corpus operators: NumPy arrays, text, Arrow batches and DataFrames."""
