"""Predefined queries over a directory of input tables; each is a function of `(spark, data_dir)`.

Queries that run a job create a new output directory under `spark.checkpoint.dir` and return the job's
result. Queries that can be expressed in plain SQL have a matching `..._SQL` constant. This reference
SQL runs on DuckDB, over views named after the tables, and the tests compare the two results.
"""
