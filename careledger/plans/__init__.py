"""Batch jobs, with one package per domain.

In each package, the job modules take DataFrames and paths. ``queries`` binds them to a data
directory as functions of ``(spark, data_dir)``, and ``sql`` provides equivalent DuckDB SQL queries
that the tests use as a reference.
"""
