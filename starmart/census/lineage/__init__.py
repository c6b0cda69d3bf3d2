"""Jobs that keep schools and municipalities comparable across census years."""
