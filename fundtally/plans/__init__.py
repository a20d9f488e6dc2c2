"""Batch jobs.

A job is a function of ``(spark, source)`` that reads its input tables, writes any outputs and
returns its result. The logic lives in DataFrame transformations in the same module, which can be
used independently. A ``.sql`` file named after a job contains the equivalent DuckDB query.
"""
