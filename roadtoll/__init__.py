"""Cleaning, statistics and models for road-crash records on Apache Spark.

Each layer builds on the ones before it:

- ``functions``: column expressions.
- ``operators``: domain-agnostic DataFrame operators.
- ``sources``: schemas, readers and writers.
- ``records``: cleaning and feature engineering for each crash table.
- ``plans`` and ``streaming``: runnable jobs, called as ``job(spark, data_dir)``.
"""
