"""Batch jobs over the warehouse tables.

A job takes `(spark, data_dir)` and returns a DataFrame. Jobs that maintain stored tables also
accept a `warehouse` directory, which defaults to a new directory under `spark.checkpoint.dir`.
A `.sql` file next to a job contains the equivalent DuckDB query.
"""
