"""Reports and jobs exposed as functions of `(spark, data_dir)` over a table export.

An export is a read-only directory with one `<table>.parquet` per table. Jobs write to a new
warehouse under `spark.checkpoint.dir`, initialized from the export, and return the written rows.

Each `<QUERY>_SQL` constant is the equivalent DuckDB reference query. Tests compare the results.
"""
