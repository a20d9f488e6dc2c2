"""Structured Streaming jobs that update results incrementally as Parquet files arrive in a table's folder.

Each job takes a trigger configuration, ``pace``. By default it processes all available files, stops
and returns its result table; when restarted with the same output folder, it processes only new files.
Results do not depend on batch boundaries or arrival order. Stored results and static tables are
bucketed, and each batch reads only the buckets that its keys map to.
"""
