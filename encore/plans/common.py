"""Helpers shared by the jobs: table paths, output folders and fixed output schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as '<tables_dir>/<name>.parquet'."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output (``spark.checkpoint.dir``)."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass an output folder explicitly"
        )
    return found.rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a fresh folder for this run of ``job`` under the shared folder."""
    if out_dir is not None:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/encore-output/{job}/{uuid.uuid4().hex}"


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a 'name TYPE, ...' schema string, in order, cast to their types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in parse_columns(schema)])


def parse_columns(schema: str) -> list[tuple[str, str]]:
    """Split 'a INT, b ARRAY<FLOAT>' into [('a', 'INT'), ('b', 'ARRAY<FLOAT>')]."""
    columns, depth, current = [], 0, ""
    for ch in schema:
        depth += ch in "<("
        depth -= ch in ">)"
        if ch == "," and depth == 0:
            columns.append(current)
            current = ""
        else:
            current += ch
    columns.append(current)
    pairs = []
    for col in columns:
        name, kind = col.strip().split(None, 1)
        pairs.append((name, kind.strip()))
    return pairs


def materialize(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a parquet table in the shared folder and return it read back.

    This cuts the lineage with one computation of ``df`` (a reliable RDD
    checkpoint would compute it twice unless cached), survives lost
    executors, and later readers get column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = output_dir(spark, f"tables/{name}", out_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def by_folder(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out for a write with ``partitionBy(*columns)``.

    Such a write sorts all rows of a task in memory.  Scans of well compressed
    tables give tasks of very many rows; here each gets a bounded share, a
    large folder is split over several, and small folders have few files.
    """
    return df.hint("rebalance", *[F.col(c) for c in columns])
