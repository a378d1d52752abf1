"""Migration jobs over the Parquet migration tables.

Each job is a function ``(spark, data_dir) -> DataFrame``: it reads the tables
it needs from ``<data_dir>/<table>.parquet``, writes its deliverables under the
session's workspace, and returns the result read back.
"""
