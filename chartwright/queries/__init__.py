"""Entry points for all jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory either holds ``<table>.parquet`` tables or is a warehouse. Jobs that write take ``output_dir``, the
warehouse to create or update; if it is omitted, they create a new warehouse under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
