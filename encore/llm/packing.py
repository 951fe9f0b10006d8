"""Pack documents into fixed-length training sequences, close to the fewest possible.

Groups of pieces are packed best-fit-decreasing on their own.  Bins that are
nearly full are final; the others meet those of neighbouring groups and are
packed again as items, group of groups by group of groups, until one group is
left.  Only piece lengths move: no text or token id is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.bins import best_fit_decreasing
from encore.llm.tokens import cut_points, token_ids
from encore.plans.common import materialize

CAPACITY = 2048
#: Pieces that one group packs in its first round, on average.
GROUP_PIECES = 20_000
#: Groups that meet in each further round.
FAN_IN = 16
#: A bin with this share of free space or less is nearly full.
NEARLY_FULL = 0.005

_PIECE = "piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
_PLACE = "bin BIGINT, offset BIGINT, open BOOLEAN, part BIGINT"


def document_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    text: str = "text",
    key: str = "doc_id",
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Token pieces of every document: key, piece, start, length, ids_crc32.

    A document is its token ids and ``end_id``; a NULL text is empty.  Only
    documents above ``capacity`` are cut, into full pieces after a shorter
    first one.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, content in zip(batch["doc"], batch["text"]):
                ids = token_ids(content, tokenizer_dir, end_id)
                starts = cut_points(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
            yield pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "ids_crc32"])

    narrow = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return narrow.mapInPandas(cut, f"doc {kind}, {_PIECE}").withColumnRenamed("doc", key)


def _pack_again(capacity: int):
    """Pack the bins of a group as items; a piece moves with its bin."""

    def pack(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        part = int(keys[0])
        order = ["bin", "offset", "doc", "piece", "start", "ids_crc32"]
        rows = rows.sort_values(order, kind="stable", na_position="last", ignore_index=True)
        _, item = np.unique(rows["bin"].to_numpy(), return_inverse=True)
        sizes = np.bincount(item, weights=rows["length"]).astype(np.int64)
        bins, offsets = best_fit_decreasing(sizes, capacity)
        fill = np.bincount(bins, weights=sizes).astype(np.int64)
        # Bins over half full can't join each other.  One bin at most is
        # emptier, so of the others the emptiest few are enough to meet those
        # of other groups; this keeps every later group small.
        free = capacity - fill
        emptiest = np.argsort(fill, kind="stable")[: 4 * FAN_IN]
        still_open = np.zeros(len(fill), dtype=bool)
        still_open[emptiest] = free[emptiest] > NEARLY_FULL * capacity
        place = bins[item]
        rows["offset"] = rows["offset"] + offsets[item]
        rows["bin"] = (np.int64(part) << 32) + place
        rows["open"] = still_open[place]
        rows["part"] = part
        return rows

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """Place pieces in sequences: adds sequence_id and offset.

    ``pieces`` has the columns of ``document_pieces`` and is read twice.  The
    offsets in a sequence have no gaps.  Sequence numbers are unique, not
    consecutive.  Repeated rows are pieces of their own.
    """
    kind = pieces.schema[key].dataType.simpleString()
    schema = f"doc {kind}, {_PIECE}, {_PLACE}"
    count = pieces.count()
    groups = max(1, -(-count // GROUP_PIECES))
    own = F.struct(F.col(key), F.col("piece"), F.col("start"), F.col("ids_crc32"))
    first = pieces.select(
        F.col(key).alias("doc"),
        "piece",
        "start",
        "length",
        "ids_crc32",
        # An item of its own for every piece of the group.
        F.monotonically_increasing_id().alias("bin"),
        F.lit(0).cast("bigint").alias("offset"),
        F.lit(True).alias("open"),
        F.pmod(F.xxhash64(own), F.lit(groups)).alias("part"),
    )
    done = []
    level, rounds = first, 0
    while True:
        packed = level.groupBy("part").applyInPandas(_pack_again(capacity), schema)
        packed = materialize(packed.withColumn("round", F.lit(rounds)), "packed-bins")
        if groups == 1:
            done.append(packed)
            break
        done.append(packed.where(~F.col("open")))
        groups = -(-groups // FAN_IN)
        level = packed.where("open").withColumn("part", F.floor(F.col("part") / FAN_IN)).drop("round")
        rounds += 1
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    # A bin number is unique in its round: 32 bits of bin, then the group, then the round.
    sequence = F.col("bin") + F.shiftleft(F.col("round").cast("bigint"), 58)
    return placed.select(
        F.col("doc").alias(key), "piece", "start", "length", "ids_crc32", sequence.alias("sequence_id"), "offset"
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    text: str = "text",
    key: str = "doc_id",
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents; one row per piece, an empty table gives none."""
    pieces = document_pieces(docs, capacity, text, key, end_id, tokenizer_dir)
    return pack_pieces(materialize(pieces, "pieces"), capacity, key)
