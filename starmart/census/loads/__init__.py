"""End-to-end loads from source files to published star schemas and yearly tables."""
