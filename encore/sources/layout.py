"""Spread a scan over the cluster when its files give too few splits.

A table written as one file with one row group is read by a single task,
and everything up to the first shuffle (parsing, hashing, decoding, partial
aggregation) then runs on one core.  When a scan has fewer partitions than
the cluster has cores, hash-partitioning it on its key columns spreads that
work; hash partitioning is deterministic, so a retried task sees the same
rows.  A large input, which already arrives in many splits, is returned
unchanged and costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread(df: DataFrame, keys: list[str], min_partitions: int | None = None) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` over the cluster's cores when it has fewer splits."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def number_rows_in_files(rows: DataFrame, name: str = "row_no") -> DataFrame:
    """Add the 1-based position of each row within its file, reading files in parallel splits.

    ``rows`` must come straight from a file scan (no shuffle in between) and
    carry ``_file`` (the file path), ``_block`` (the split's start offset) and
    ``_scan_id`` (``monotonically_increasing_id()``, which increases along
    each split).  Each split is counted; a per-file running sum over the
    splits, a table with one row per split, gives each split's offset.  No
    file is ever gathered into one task, however large it is.
    """
    splits = rows.groupBy("_file", "_block").agg(
        F.min("_scan_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    numbered = rows.join(offsets.drop("_n"), ["_file", "_block"])
    position = F.col("_offset") + (F.col("_scan_id") - F.col("_first")) + 1
    return numbered.withColumn(name, position.cast("bigint")).drop("_offset", "_first")


def number_lines(lines: DataFrame, name: str = "row_no", block: int = 100_000) -> DataFrame:
    """Add each row's 1-based place within its file by ``line_no``, whatever lines are missing.

    Rows are numbered in blocks of line numbers, each starting where the
    file's earlier blocks end, so a long file is spread over many tasks.
    """
    placed = lines.withColumn("_block", F.floor(F.col("line_no") / block))
    sizes = placed.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_name", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("file_name", "_block").orderBy("line_no", "value")
    numbered = placed.withColumn("_place", F.row_number().over(inside)).join(starts, ["file_name", "_block"])
    return numbered.withColumn(name, (F.col("_start") + F.col("_place")).cast("bigint")).drop("_block", "_start", "_place")
