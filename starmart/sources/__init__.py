"""Readers and writers for delimited files, zip archives, Parquet warehouses and JDBC databases."""
