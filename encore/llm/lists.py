"""Order and sum very long lists that no single task has to hold."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.plans.common import materialize

#: Elements that one task follows, numbers or sums at a time.
BLOCK = 200_000


def numbered(rows: DataFrame, order: list[str], name: str = "number") -> DataFrame:
    """Written ``rows`` with their place in ``order``, from 0 without gaps.

    Rows are sorted range by range; each range starts where the one before it ends.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Holds the task's number in the upper bits and the row's place in the task in the lower 33.
    placed = materialize(ranged.withColumn(name, F.monotonically_increasing_id()), "numbered")
    sizes = placed.groupBy(F.shiftright(name, 33).alias("range")).agg(F.count("*").alias("size"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("range_start"))
    joined = placed.withColumn("range", F.shiftright(name, 33)).join(F.broadcast(starts), "range")
    place = F.col("range_start") + F.col(name).bitwiseAND((1 << 33) - 1)
    return joined.withColumn(name, place).select(placed.columns)


def running_sums(rows: DataFrame, place: str, values: list[str], block: int = BLOCK) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its sum up to and including that row.

    ``place`` numbers the rows from 0 without gaps, so blocks are equally large.
    """
    rows = rows.withColumn("block", F.floor(F.col(place) / block))
    totals = rows.groupBy("block").agg(*[F.sum(v).alias(f"{v}_before") for v in values])
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("block", *[F.coalesce(F.sum(f"{v}_before").over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    inside = Window.partitionBy("block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({v: F.sum(v).over(inside) for v in values}).join(F.broadcast(totals), "block")
    return summed.withColumns({v: F.col(v) + F.col(f"{v}_before") for v in values}).drop("block", *[f"{v}_before" for v in values])


_FOLLOWED = "item BIGINT, head BIGINT, offset BIGINT, next BIGINT, size BIGINT"


def _follow(group: pd.DataFrame) -> pd.DataFrame:
    """Join the elements of a block that follow each other: head and distance from it for each."""
    item = group["item"].to_numpy()
    order = np.argsort(item)
    item, size = item[order], group["size"].to_numpy()[order]
    following = group["next"].fillna(-1).to_numpy().astype(np.int64)[order]
    place = np.minimum(np.searchsorted(item, following), len(item) - 1)
    inside = item[place] == following
    head, offset = np.arange(len(item)), np.zeros(len(item), dtype=np.int64)
    head[place[inside]] = np.flatnonzero(inside)
    offset[place[inside]] = size[inside]
    while (head[head] != head).any():  # each step doubles the distance looked back
        offset, head = offset + offset[head], head[head]
    last = np.flatnonzero(~inside)
    onward, length = np.full(len(item), -1), np.zeros(len(item), dtype=np.int64)
    onward[head[last]], length[head[last]] = following[last], offset[last] + size[last]
    onward = pd.array(onward, dtype="Int64")
    onward[onward < 0] = pd.NA
    return pd.DataFrame({"item": item, "head": item[head], "offset": offset, "next": onward, "size": length})


def _pair_up(level: DataFrame, turn: int) -> DataFrame:
    """Join about a quarter of the elements to the one before them, by tossed coins."""
    coin = lambda item: F.xxhash64(item, F.lit(turn)).bitwiseAND(1)
    takes = (coin(F.col("item")) == 0) & F.coalesce(coin(F.col("next")) == 1, F.lit(False)) & F.col("next").isNotNull()
    taking = level.where(takes).toDF("taker", "taken", "taker_size")
    alone = level.where(~takes & (coin(F.col("item")) == 0))
    met = level.where(coin(F.col("item")) == 1).join(taking, F.col("item") == F.col("taken"), "left")
    row = lambda *values: F.struct(*[v.cast("bigint").alias(n) for v, n in zip(values, ["item", "head", "offset", "next", "size"])])
    nothing, item, taker = F.lit(None), F.col("item"), F.col("taker")
    joined = F.array(
        row(taker, taker, F.lit(0), F.col("next"), F.col("taker_size") + F.col("size")),
        row(item, taker, F.col("taker_size"), nothing, nothing),
    )
    own = row(item, item, F.lit(0), F.col("next"), F.col("size"))
    return met.select(F.inline(F.when(taker.isNull(), F.array(own)).otherwise(joined))).unionByName(alone.select(own.alias("r")).select("r.*"))


def list_places(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """Place of every element of a linked list, from 0: item, place.

    ``links`` has BIGINT columns item, numbered from 0 without gaps, and next,
    NULL for the last element.  Elements with neighbouring numbers are joined
    first, then pairs by chance, until what is left fits one task; then the
    joined elements get their places back.
    """
    level, rounds = links.select("item", "next", F.lit(1).cast("bigint").alias("size")), []
    left = None
    while left is None or left > 1:
        if left is None or left <= block:
            part: Column = F.lit(0) if left else F.floor(F.col("item") / block)
            joined = level.groupBy(part.alias("part")).applyInPandas(_follow, _FOLLOWED)
        else:
            joined = _pair_up(level, len(rounds))
        joined = materialize(joined, "joined-lists")
        rounds.append(joined)
        level = joined.where("item = head").select("item", "next", "size")
        whole, left = left is not None and left <= block, level.count()
        if whole and left > 1:
            raise ValueError("the links form more than one list")
    places = level.select("item", F.lit(0).cast("bigint").alias("place"))
    for joined in reversed(rounds):
        starts = places.toDF("head", "start")
        places = materialize(joined.join(starts, "head").select("item", (F.col("start") + F.col("offset")).alias("place")), "list-places")
    return places
