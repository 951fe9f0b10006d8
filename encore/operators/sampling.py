"""Repeatable sampling and splitting that do not depend on partitioning.

Spark's ``sample`` and ``randomSplit`` are seeded per partition, so their
rows change when the input is laid out differently.  The keyed versions here
hash (seed, key) with md5, a rule any engine can reproduce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.parsing import md5_bucket, md5_text


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    keys: Sequence[str] | None = None,
    buckets: int = 100,
) -> list[DataFrame]:
    """Disjoint parts of about the given weights that together cover ``df``.

    With ``keys`` each row goes to the part of its md5 bucket of
    '<seed>:<key values>', so rows sharing keys stay together and the split
    is the same on any cluster; without ``keys`` it is ``randomSplit``.
    """
    if keys is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w
        bounds.append(round(buckets * acc / total))
    bucket = md5_bucket(seed, *keys, buckets=buckets)
    keyed = df.withColumn("_bucket", bucket)
    parts, low = [], 0
    for high in bounds:
        parts.append(keyed.where((F.col("_bucket") >= low) & (F.col("_bucket") < high)).drop("_bucket"))
        low = high
    return parts


def sample_rows(df: DataFrame, key: str, n: int = 3, seed: int = 42, order: Sequence[str] = ()) -> DataFrame:
    """``n`` independent draws with replacement, one row per draw, numbered by ``draw``.

    Draw ``d`` takes the row whose ``key`` gives the smallest
    md5('<seed>:<d>:<key>'); rows sharing a key are ordered by ``order``.  The
    key should be unique per row for uniform draws.  Each task keeps one
    candidate per draw, so only ``n`` rows per task reach the shuffle.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    exploded = df.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("draw"), *df.columns)
    keyed = exploded.withColumn("_h", md5_text(seed, F.col("draw"), F.col(key)))
    rest = [c for c in df.columns if c not in order]
    best = F.min(F.struct("_h", *order, *rest)).alias("_b")
    return keyed.groupBy("draw").agg(best).select(
        F.col("draw").cast("int").alias("draw"), *[F.col(f"_b.{c}").alias(c) for c in df.columns]
    )
