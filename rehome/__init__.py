"""rehome: DataFrame jobs for data migration and cleanup on Apache Spark.

The package is organised by what a migration team needs:

* ``functions`` - column expressions (folded text keys, list splitting, dates,
  URLs, XML checks) that stay inside Spark's code-generated stages.
* ``operators`` - DataFrame-to-DataFrame building blocks (remap a list column,
  deduplicate, backfill, pivot, running totals, joins and set operations).
* ``sources`` - reading and writing: file inventories, XML records, delimited
  exports, binary blobs, versioned tables and range-by-range loads.
* ``plans`` - the migration jobs themselves, each a function of
  ``(spark, data_dir)`` over the migration tables stored as Parquet.
* ``streaming`` - Structured Streaming versions of the jobs that must keep up
  with appended rows.
"""

__version__ = "0.2.0"
