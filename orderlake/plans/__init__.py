"""End-to-end jobs and reports.  Functions taking ``(spark, root)`` read the tables stored as ``<root>/<name>.parquet``."""
