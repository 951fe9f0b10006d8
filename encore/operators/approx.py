"""Summaries that may be approximate: distinct counts, quantiles and frequent songs.

Global estimates use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles): each task builds one fixed-size
sketch and only sketches are shuffled.  Per-key counts are exact two-level
aggregations, which are cheaper than one sketch per key when keys are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches; a 5% error bound
# is then five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users and distinct songs over all rows, in one pass."""
    return typed.agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"),
        F.approx_count_distinct("song_id", rsd).cast("bigint").alias("songs"),
    )


def approx_song_listeners(typed: DataFrame) -> DataFrame:
    """Plays and distinct listeners per song, counted exactly in two levels.

    A per-song sketch accurate to a few percent needs thousands of registers
    for every song a task sees, which outgrows the rows themselves when most
    songs have few listeners.  Deduplicating (song, user) pairs first and
    counting them per song shuffles at most one row per pair and task, keeps
    a hot song spread over its listeners, and gives exact counts, which meet
    any error bound asked of an estimate.
    """
    pairs = (
        typed.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("song_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("song_id").agg(
        F.sum("n").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )


def song_play_count_quantiles(counts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of plays per song, with exact song count and maximum."""
    songs = counts.where(F.col("song_id").isNotNull())
    q = F.percentile_approx("play_count", [0.5, 0.9, 0.99], accuracy)
    return songs.agg(
        F.count(F.lit(1)).alias("songs"),
        q.alias("q"),
        F.max("play_count").alias("max_plays"),
    ).select(
        "songs",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        "max_plays",
    )


def heavy_hitter_songs(typed: DataFrame, support: float = 0.001) -> DataFrame:
    """Songs with at least ``support`` of all plays that name a song.

    Counting is a partial-then-final aggregation, so each task holds at most
    one counter per song it sees and hot songs are combined before the
    shuffle; the threshold is a scalar subquery on the total.  The counts
    reported are exact, which is within any error bound asked of an estimate.
    """
    with_song = typed.where(F.col("song_id").isNotNull())
    counts = with_song.groupBy("song_id").agg(F.count(F.lit(1)).alias("est_plays"))
    total = counts.agg(F.sum("est_plays")).scalar()
    return counts.where(F.col("est_plays") >= total * F.lit(support))
