"""Dashboard tables computed from the infrastructure star schema."""
