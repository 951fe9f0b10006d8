"""Reject documents whose statistics are outliers for their language and source.

Location and spread of the statistics are minimum-covariance-determinant
estimates: from medians on, concentration steps re-estimate mean and
covariance from the share of documents that lies closest, so junk doesn't
widen the limits it is judged by.  Each step is one aggregation over all
documents; a group with a third of them is combined inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from encore.llm.words import blocks, text_lists
from encore.plans.common import materialize

SEPARATORS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Words in a window that counts as repeated.
WINDOW = 5

#: The judged statistics and the least standard deviation each is taken to
#: have, so that one odd character isn't an outlier where most texts have none.
STATISTICS = {"word_length": 0.1, "symbol_rate": 0.2, "repeat_share": 0.05, "upper_share": 0.05, "mark_rate": 0.1}
#: Share of a group's documents that the estimates rest on.
SUPPORT = 0.75
#: Normal data's covariance over that of its nearest 75%: SUPPORT divided by
#: P(X <= q), where X is chi-square with two more degrees of freedom than there
#: are statistics and q is the SUPPORT quantile with as many as there are.
WIDENING = 1.412
STEPS = 3
#: Groups below this size are judged together with the language's other small ones.
MIN_GROUP = 100
#: Squared distance beyond which a document is rejected: the 99.9% quantile
#: of chi-square with as many degrees of freedom as there are statistics.
CUTOFF = 20.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
IS_MARK = np.array([33 <= b <= 126 and not chr(b).isalnum() for b in range(256)])


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside windows that occur twice or more; ``hashes`` has one per window start."""
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(hashes, again))
    return int(np.minimum(np.diff(starts, append=starts[-1] + WINDOW), WINDOW).sum())


def _count(texts: Sequence[str | None]) -> Iterator[tuple[int, ...]]:
    texts = [t or "" for t in texts]
    for begin, end, words in blocks(texts):
        data, windows = words.data, words.windows(WINDOW)
        upper = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
        marks = np.concatenate([[0], np.cumsum(IS_MARK[data])])
        for i, text in enumerate(texts[begin:end]):
            first, last = words.first[i], words.first[i + 1]
            lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
            start, stop = words.text_start[i], words.text_start[i + 1]
            yield (
                last - first,
                len(text) - sum(map(text.count, SEPARATORS)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                _repeated_words(windows[first : max(first, last - WINDOW + 1)]),
                upper[stop] - upper[start],
                marks[stop] - marks[start],
            )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    rows = [row for part in text_lists(texts) for row in _count(part)]
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS)).T
    return pa.StructArray.from_arrays([pa.array(column.copy()) for column in columns], names=COUNTS)


# Each text is counted once, also where several columns and a filter use the counts.
_counts = _counts.asNondeterministic()


def text_counts(text: Column) -> Column:
    """Counts of a whole text, as a struct with the fields COUNTS; NULL counts as an empty text.

    Words, their characters, symbols, lines that repeat an earlier one, words
    in windows that occur twice, ASCII capitals and ASCII punctuation.
    """
    return _counts(text)


def base_failed() -> Column:
    """Whether the counts alone rule a document out: too short, or too much of it repeated."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _statistics() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    values = {
        "word_length": F.log(F.greatest(F.col("word_chars") / words, F.lit(0.1))),
        "symbol_rate": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "upper_share": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
        "mark_rate": F.col("n_marks") / words,
    }
    return [values[name].alias(name) for name in STATISTICS]


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's ``center`` under its ``inverse`` covariance."""
    names, size = list(STATISTICS), len(STATISTICS)
    off = [F.col(name) - F.col("center")[i] for i, name in enumerate(names)]
    return sum(off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size))


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Center and inverse covariance of each group from its sums."""
    size, floor = len(STATISTICS), np.diag(np.square(list(STATISTICS.values())))
    for batch in batches:
        centers, inverses = [], []
        for n, sums, products in zip(batch["n"], batch["sums"], batch["products"]):
            center = np.array(sums) / n
            spread = np.array(products).reshape(size, size) / n - np.outer(center, center)
            centers.append(center)
            inverses.append(np.linalg.inv(WIDENING * spread + floor).ravel())
        yield pd.DataFrame({"group": batch["group"], "center": centers, "inverse": inverses})


def _own() -> Column:
    return F.to_json(F.struct("lang", "source"))


def _groups(sound: DataFrame, min_group: int) -> DataFrame:
    """Group of each (lang, source): itself, else the small ones of its language, else all small ones."""
    sizes = sound.groupBy("lang", "source").count().withColumn("own", _own())
    small = sizes.where(F.col("count") < min_group).groupBy("lang").agg(F.sum("count").alias("pooled"))
    joined = sizes.alias("s").join(small.alias("p"), F.col("s.lang").eqNullSafe(F.col("p.lang")), "left")
    group = (
        F.when(F.col("count") >= min_group, F.concat(F.lit("source "), "own"))
        .when(F.col("pooled") >= min_group, F.concat(F.lit("language "), F.to_json(F.struct("s.lang"))))
        .otherwise(F.lit("rest"))
    )
    return joined.select("own", group.alias("group"))


def group_limits(counted: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Robust center and inverse covariance for each (lang, source): own, center, inverse.

    ``counted`` has lang, source and the counts, and should be a written table.
    NULL languages and sources are groups of their own; groups that stay below
    ``min_group`` documents even together get no limits.
    """
    sound = counted.where(~base_failed())
    groups = materialize(_groups(sound, min_group), "outlier-groups")
    judged = sound.withColumn("own", _own()).join(groups, "own").select("group", *_statistics())
    judged = materialize(judged, "outlier-statistics")
    names = list(STATISTICS)
    # Medians and the spread between quartiles start the concentration steps.
    thirds = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    start = judged.groupBy("group").agg(
        F.count("*").alias("members"), *[F.percentile_approx(name, thirds, 1000).alias(name) for name in names]
    )
    start = materialize(start.where(F.col("members") >= min_group), "outlier-quartiles")
    spread = [F.pow((F.col(n)[2] - F.col(n)[0]) / 1.35, 2) + float(STATISTICS[n] ** 2) for n in names]
    cells = [1 / spread[i] if i == j else F.lit(0.0) for i in range(len(names)) for j in range(len(names))]
    found = start.select(
        "group", F.array(*[F.col(n)[1] for n in names]).alias("center"), F.array(*cells).alias("inverse")
    )
    for _ in range(STEPS):
        near = judged.join(found, "group").select("group", *names, _distance().alias("distance"))
        limit = near.groupBy("group").agg(F.percentile_approx("distance", F.lit(SUPPORT), 1000).alias("limit"))
        inner = near.join(materialize(limit, "outlier-limits"), "group").where(F.col("distance") <= F.col("limit"))
        sums = inner.groupBy("group").agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(a) for a in names]).alias("sums"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names]).alias("products"),
        )
        schema = "group STRING, center ARRAY<DOUBLE>, inverse ARRAY<DOUBLE>"
        found = materialize(sums.mapInPandas(_estimates, schema), "outlier-estimates")
    return materialize(groups.join(found, "group").select("own", "center", "inverse"), "outlier-known")


def judge(counted: DataFrame, limits: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Add base_failed, distance and kept to rows with lang, source and the counts.

    ``kept`` is false for documents that fail the base rules and for outliers
    of their group.  Without limits the distance is NULL and only the base
    rules decide.
    """
    joined = counted.withColumn("own", _own()).join(limits, "own", "left").select("*", *_statistics())
    distance = F.when(F.col("center").isNotNull(), _distance())
    outlier = F.coalesce(F.col("distance") > cutoff, F.lit(False))
    return (
        joined.withColumn("base_failed", base_failed())
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & ~outlier)
        .drop("own", "center", "inverse", *STATISTICS)
    )


def count_documents(docs: DataFrame, text: str, lang: str, source: str, key: str) -> DataFrame:
    """One row per document: id, lang, source and the counts, written once."""
    narrow = docs.select(
        F.col(key).alias("id"),
        F.col(lang).cast("string").alias("lang"),
        F.col(source).cast("string").alias("source"),
        text_counts(F.col(text)).alias("counts"),
    )
    return materialize(narrow.select("id", "lang", "source", "counts.*"), "outlier-counts")


def quality_report(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", key: str = "doc_id"
) -> DataFrame:
    """Counts and verdict of every document: key, lang, source, the counts, base_failed, distance, kept."""
    counted = count_documents(docs, text, lang, source, key)
    return judge(counted, group_limits(counted)).withColumnRenamed("id", key)


def sound_documents(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", key: str = "doc_id"
) -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, unchanged.

    Texts are counted twice rather than shuffled to meet their verdict.
    """
    limits = group_limits(count_documents(docs, text, lang, source, key))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(lang).cast("string").alias("lang"),
        F.col(source).cast("string").alias("source"),
        text_counts(F.col(text)).alias("counts"),
    )
    return judge(rows.select("row", "lang", "source", "counts.*"), limits).where("kept").select("row.*")
