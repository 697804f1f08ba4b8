"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write also take a run-specific ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Existing data is never overwritten. Jobs that read both incoming and stored tables take
``tables_dir`` for the stored ones. This is usually the previous load's output, and defaults to the input directory.

Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the corresponding jobs' results.
"""
