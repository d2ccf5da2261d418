"""orderlake: an e-commerce order lakehouse on Apache Spark.

Orders land as JSON Lines objects (Bronze) or as messages on an order topic.
The library types them into Silver Parquet tables, aggregates Silver into Gold
revenue reports, and runs the streaming ingest with checkpointed, exactly-once
Parquet sinks.  Every transform is a DataFrame -> DataFrame function built from
Spark's own expressions, so Catalyst prunes, pushes down and code-generates it.

Layout:
  functions/  column expressions: casts, money, wire formats, name keys
  sources/    readers and writers: Bronze lines, message source, Parquet
  operators/  DataFrame transforms: projections, aggregates, ranking, records
  plans/      end-to-end jobs and reports over a folder of tables
  streaming/  Structured Streaming ingest, stateful aggregates, sink upkeep
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
