"""Batch jobs.

A job is called as ``job(spark, data_dir)`` and returns its result as a DataFrame. Jobs that also
write files take ``output_dir``; without it they write to a new folder in the shared workspace.

Each ``*_sql`` module holds DuckDB SQL reference implementations of the jobs in the corresponding
module. The tests compare the Spark results against them.
"""
