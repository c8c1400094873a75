"""Predefined queries and job runs over a data folder.

Each query is a function of `(spark, data_dir)` that returns a DataFrame; see `dataset` for the
folder layout. Queries that run a job write to a new folder under `spark.checkpoint.dir` and return
the job's stored output.
"""
