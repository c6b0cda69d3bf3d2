"""Data quality jobs that validate keys, grain and values, and profile data before modelling."""
