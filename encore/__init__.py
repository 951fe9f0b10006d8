"""encore: Spark-native jobs over play logs and labelled image catalogs.

The library is a set of DataFrame-to-DataFrame operators (``encore.operators``),
readers for the landed inputs (``encore.sources``), column expressions
(``encore.functions``), ready-made jobs over a folder of tables
(``encore.plans``) and incremental versions of the ingest and running
aggregates (``encore.streaming``).  It never creates a SparkSession itself,
except in the command-line entry point ``encore.cli``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
