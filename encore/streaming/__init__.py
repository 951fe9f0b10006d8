"""Incremental versions of the ingest jobs and running aggregates.

Each stream reads newly landed files with Spark's file stream source, keeps
its progress (and, for aggregates, its per-key state) in a checkpoint folder,
and writes every micro-batch to a folder named after the batch id with
overwrite semantics.  A batch replayed after a crash rewrites the same folder,
so results are exactly-once even though the writes are plain parquet.
"""
