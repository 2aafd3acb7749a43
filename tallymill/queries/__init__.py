"""Named queries over a folder of Parquet tables, which are declared in `sources.tables`.

Each query is a function `(spark, data_dir) -> DataFrame`. Any output it writes goes to a new folder
under `spark.checkpoint.dir`. Queries that can be expressed in SQL have an independent DuckDB
reference query next to the function, and the tests compare their results.
"""
