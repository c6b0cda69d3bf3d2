"""Jobs for an annual school census, built on the core library.

Every job is a function ``job(spark, data_dir)`` that reads a directory of the Parquet tables
described in ``tables`` and returns a DataFrame. Jobs that write output also accept a ``target``
directory, which defaults to a new directory under ``spark.checkpoint.dir``. The ``.sql`` file
named after a job defines its expected result as a DuckDB query.
"""
