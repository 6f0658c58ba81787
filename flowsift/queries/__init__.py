"""Built-in queries over a snapshot: a directory with one `<table>.parquet` per table.

Each query is a function of `(spark, data_dir)`. Queries that persist data write it under
`output_dir`, which defaults to a new directory in `spark.checkpoint.dir`.

If a query can be expressed in SQL, the adjacent `<NAME>_SQL` constant holds its reference SQL,
written for DuckDB with a UTC connection. The tests compare the two results.
"""
