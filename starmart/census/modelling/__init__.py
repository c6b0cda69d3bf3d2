"""Jobs that build individual parts of a star schema: dimensions, fact rows and their keys."""
