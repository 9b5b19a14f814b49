"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the raw tables as ``<name>.parquet``. Queries that write output use a unique
path under the session's checkpoint directory, so calls never share or reuse results. To choose the
output location, call the jobs in ``loans``, ``datasets`` and ``streaming`` directly.
"""
