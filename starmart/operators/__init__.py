"""Generic DataFrame transformations, independent of any specific table or target."""
