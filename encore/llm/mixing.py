"""Mix document sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight
(Efraimidis and Spirakis); the documents of a source with the smallest keys
are the sample.  A source whose target exceeds its size is first repeated in
complete epochs; only the rest of its target is filled from the sorted keys.

The cut of each source is found from a histogram of the keys: only the
documents of the one bucket that holds the cut are sorted, so a source with a
third of all documents is never gathered in one task, and texts are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.plans.common import materialize

#: Words are runs of other characters than these.
WORD = r"[^\x20\x09-\x0D]+"
#: Least quality weight; the key histogram is laid out for weights from here to 1.
MIN_QUALITY = 0.25
KEY_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def text_quality(text: Column) -> Column:
    """Quality weight from MIN_QUALITY to 1: falls with the share of digits and symbols."""
    marks = F.regexp_count(text, F.lit(r"[0-9#*$%&|<>{}=_~^\[\]\\]"))
    share = marks / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(MIN_QUALITY), 1 - 5 * share), F.lit(MIN_QUALITY))


def source_targets(sources: DataFrame, weights: Sequence[float] | Mapping, max_epochs: int) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_epochs`` times its size.

    ``sources`` has one row per source: source, source_size.  A source at its
    limit passes the excess on to the others by weight.  With a sequence,
    sources take its weights in turn, in code point order, NULL last; a
    mapping names a weight per source (0 where missing).
    """
    # One row per source, so the windows over all sources stay small.
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    else:
        turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_epochs)
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = sources.withColumn("weight", weight).withColumn("limit", limit)
    out = weighed.where(F.col("weight") > 0)
    before = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    total = sources.agg(F.sum("source_size").cast("double").alias("total"))
    # The sources at their limit are the first by limit / weight; the level of
    # the others is the greatest that any position of the cut gives.
    levels = out.crossJoin(F.broadcast(total)).withColumn("level", (F.col("total") - before) / left)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def _keyed(docs: DataFrame, text: str, source: str, key: str, seed: int) -> list[Column]:
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(1 << 53)
    return [
        F.col(source).cast("string").alias("source"),
        F.col(key).alias("doc"),
        (-F.log(draw) / text_quality(F.col(text))).alias("draw"),
    ]


def mix_cuts(keyed: DataFrame, weights: Sequence[float] | Mapping, max_epochs: int) -> DataFrame:
    """One row per source: target, complete epochs, and the last (draw, doc) of the partial one.

    ``keyed`` has source, doc, draw and size, and is read several times.
    """
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("int"))
    targets = materialize(
        targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets"
    )
    bucket = F.floor((1 - F.exp(-MIN_QUALITY * F.col("draw"))) * KEY_BUCKETS).cast("int")
    bucketed = keyed.withColumn("bucket", bucket)
    along = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    histogram = (
        bucketed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(along), F.lit(0)))
    )
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    # The cut lies in the last bucket that begins within the rest; if the
    # first document there is already too much, it is the bucket's start.
    edge = (
        histogram.alias("h")
        .join(targets.alias("t"), same("h", "t"))
        .where(F.col("before") <= F.col("rest"))
        .groupBy("h.source")
        .agg(F.max_by(F.struct("bucket", "before", "rest"), "bucket").alias("edge"))
        .select("source", "edge.*")
    )
    edge = materialize(edge, "mix-edges")
    inside = (
        bucketed.alias("k")
        .join(edge.alias("e"), same("k", "e") & (F.col("k.bucket") == F.col("e.bucket")))
        .select("k.source", "draw", "doc", "size", "before", "rest")
    )
    order = Window.partitionBy("source").orderBy("draw", "doc")
    middle = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    cuts = (
        inside.withColumn("middle", middle)
        .where(F.col("middle") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("draw", "doc")).alias("last"))
    )
    # Without a document inside, everything before the edge bucket is taken.
    start = edge.select("source", (-F.log(1 - F.col("bucket") / KEY_BUCKETS) / MIN_QUALITY).alias("start"))
    return (
        targets.alias("t")
        .join(cuts.alias("c"), same("t", "c"), "left")
        .join(start.alias("s"), same("t", "s"), "left")
        .select("t.source", "source_size", "target", "epochs", "rest", "last", "start")
    )


def _copies() -> Column:
    """Times a document is taken, from its key and its source's cut."""
    inside = F.when(F.col("last").isNotNull(), F.struct("draw", "doc") <= F.col("last"))
    partial = (F.col("rest") > 0) & F.coalesce(inside, F.col("draw") < F.col("start"), F.lit(False))
    return F.coalesce(F.col("epochs") + partial.cast("int"), F.lit(0))


def mix_report(
    docs: DataFrame,
    weights: Sequence[float] | Mapping = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 42,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """What the mix takes of each document: key, source, size, source_size, target, copies, taken.

    Sizes are in words; a NULL text has none.  Documents with a NULL source
    form a source of their own.  Rows that repeat a key and text are taken
    together.  The draw depends on seed and key only, so reruns agree.
    An empty table gives no rows.
    """
    keyed = materialize(
        docs.select(*_keyed(docs, text, source, key, seed), word_count(F.col(text)).alias("size")), "mix-keys"
    )
    cuts = materialize(mix_cuts(keyed, weights, max_epochs), "mix-cuts")
    taken = keyed.alias("k").join(cuts.alias("c"), F.col("k.source").eqNullSafe(F.col("c.source")), "left")
    return taken.select(
        F.col("doc").alias(key),
        F.col("k.source").alias("source"),
        "size",
        "source_size",
        "target",
        _copies().alias("copies"),
        (F.col("size") * _copies()).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] | Mapping = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 42,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as ``mix_report`` takes it, columns unchanged."""
    drawn = _keyed(docs, text, source, key, seed)
    keyed = materialize(docs.select(*drawn, word_count(F.col(text)).alias("size")), "mix-keys")
    cuts = materialize(mix_cuts(keyed, weights, max_epochs), "mix-cuts")
    rows = docs.select(F.struct("*").alias("row"), *drawn)
    return (
        rows.alias("k")
        .join(cuts.alias("c"), F.col("k.source").eqNullSafe(F.col("c.source")))
        .select("row", F.explode(F.array_repeat(F.lit(True), _copies())).alias("copy"))
        .select("row.*")
    )
