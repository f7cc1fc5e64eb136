"""quayside: ingestion, lake upkeep and warehouse analytics on Spark.

The package is a set of plain functions from DataFrames to DataFrames, plus
thin readers, writers and streaming jobs around them:

* ``sources``   - table readers, CSV line loading with error budgets, external
                  tables, archive and Parquet scans.
* ``functions`` - column expressions: playback payload decoding and encoding,
                  telemetry line parsing, key-to-shard hashing, UTC time parts.
* ``operators`` - warehouse reports, table layout, stream metrics, delivery
                  batching and audits, telemetry reports and lake upkeep.
* ``streaming`` - Structured Streaming jobs: sharded log, consumer, archive,
                  telemetry conversion with dead letters, keyed de-duplication.
* ``plans``     - whole jobs bound to a folder of tables, each a function of
                  ``(spark, folder)`` returning a DataFrame.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
