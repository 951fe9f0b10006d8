"""Idempotent micro-batch writes and readers for their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch to '<table_dir>/batch_id=<id>', replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batches written by :func:`write_batch`, with ``batch_id`` as a column.

    Returns an empty frame of ``schema`` when no batch has been written yet.
    """
    try:
        return spark.read.option("basePath", table_dir).parquet(f"{table_dir}/batch_id=*")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema + ", batch_id INT")


def run_until_caught_up(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything that has landed so far, then stop.

    Uses the ``availableNow`` trigger, so the same code serves a scheduled
    catch-up job and, with another trigger, a long-running stream; progress
    is kept in ``checkpoint_dir`` and a later run resumes where this one
    stopped.
    """
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def latest_per_key(updates: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The newest row per key among update batches, by the monotone column ``order``."""
    values = [c for c in updates.columns if c not in keys]
    best = F.max(F.struct(F.col(order), F.col("batch_id"), *[F.col(c) for c in values if c not in (order, "batch_id")]))
    kept = updates.groupBy(*keys).agg(best.alias("b"))
    return kept.select(*keys, *[F.col(f"b.{c}").alias(c) for c in values])
