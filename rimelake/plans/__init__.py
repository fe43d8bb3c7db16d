"""Batch jobs, organized into one package per domain.

A module usually has three layers: DataFrame transformations, jobs that apply them to a `Store`,
and query functions that take `(spark, data_dir)`, run a job over a directory of input tables
and return its result.
"""
