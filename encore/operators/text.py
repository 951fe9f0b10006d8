"""Token counts over text lines, split on the single space character only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokens(lines: DataFrame) -> DataFrame:
    """One row per non-empty token: split on ' ' only; tabs, case and punctuation kept."""
    return lines.select(
        "file_name", "line_no", F.explode(F.split(F.col("value"), " ", -1)).alias("token")
    ).where(F.col("token") != "")


def word_counts(lines: DataFrame, prefix: str | None = "wi") -> DataFrame:
    """Occurrences of each token that starts with ``prefix`` (all tokens when None)."""
    t = tokens(lines)
    if prefix is not None:
        t = t.where(F.col("token").startswith(prefix))
    return t.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def word_frequencies(lines: DataFrame) -> DataFrame:
    """Occurrences of every token and the number of distinct lines holding it.

    Each line contributes its tokens once for the occurrence count and its
    distinct tokens (``array_distinct``, linear in the line's length) once for
    the line count; both streams feed a single aggregation, so there is one
    shuffle with partial counts per task, however long a line is.
    """
    parts = F.split(F.col("value"), " ", -1)
    occurrences = lines.select(F.explode(parts).alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("line"))
    per_line = lines.select(
        F.explode(F.array_distinct(parts)).alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("line")
    )
    tokens_ = occurrences.unionByName(per_line).where(F.col("token") != "")
    return tokens_.groupBy("token").agg(
        F.sum("occ").cast("bigint").alias("count"), F.sum("line").cast("bigint").alias("lines")
    )
