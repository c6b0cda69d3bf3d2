"""Jobs that cast raw string records to typed columns."""
