"""Landing zone jobs for raw delimited files and yearly zip archives."""
