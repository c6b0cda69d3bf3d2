"""Education indicators computed directly from school reports."""
