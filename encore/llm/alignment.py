"""Align the tokens of two vocabularies over the same text.

A text's tokens and its bytes form an incidence matrix for each vocabulary.
The row products of one matrix with the other's transpose are the pairs of
tokens that overlap.  Bytes where tokens of both end cut the text into groups;
products of group incidences are the pairs of ids that stand in one group.
Matrices are compressed rows in numpy and cover a bounded run of a text.

Counts over the corpus are Spark aggregations of the pairs of ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import encode, piece_model, token_bytes
from encore.llm.words import spans, text_lists
from encore.plans.common import materialize

#: Bytes of a text whose incidences are in memory at a time.
PRODUCT_BYTES = 1 << 18
#: Pairs of ids in the table that goes to every task; rarer ones are joined.
FREQUENT_PAIRS = 500_000
#: A pair of ids is one number: the first id times this, plus the second.
PAIR_BASE = 1 << 32


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row i has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (row, column, value) of left times right, by rows.

    Each entry of a row of ``left`` adds that multiple of a row of ``right``.
    """
    width = np.diff(right.starts)[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), width)
    shift = right.starts[left.columns] - (np.cumsum(width) - width)
    place = np.arange(len(row)) + np.repeat(shift, width)
    column, value = right.columns[place], np.repeat(left.values, width) * right.values[place]
    if not len(row):
        return row, column, value
    entry = row * (int(column.max()) + 1) + column
    if (np.diff(entry) < 0).any():
        order = np.argsort(entry, kind="stable")
        entry, row, column, value = entry[order], row[order], column[order], value[order]
    first = np.flatnonzero(np.diff(entry, prepend=-1))
    return row[first], column[first], np.add.reduceat(value, first)


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (token of A, token of B) that share a byte; tokens are given by where they end."""
    a_starts, b_starts = np.concatenate([[0], a_ends[:-1]]), np.concatenate([[0], b_ends[:-1]])
    found, first = [], 0
    while first < len(a_ends):
        begin = a_starts[first]
        last = max(first + 1, int(np.searchsorted(a_ends, begin + PRODUCT_BYTES, "right")))
        stop = a_ends[last - 1]
        ones = np.ones(stop - begin, dtype=np.int64)
        a_bytes = Rows(np.append(a_starts[first:last], stop) - begin, np.arange(stop - begin), ones)
        low, high = np.searchsorted(b_ends, begin, "right"), np.searchsorted(b_starts, stop, "left")
        sizes = np.minimum(b_ends[low:high], stop) - np.maximum(b_starts[low:high], begin)
        bytes_b = Rows(np.arange(stop - begin + 1), np.repeat(np.arange(low, high), sizes), ones)
        row, column, _ = product(a_bytes, bytes_b)
        found.append((row + first, column))
        first = last
    return tuple(np.concatenate(part) for part in zip(*found))


def group_links(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids that stand in one group, as numbers, and how many pairs of tokens each stands for."""
    a_known, a_row = np.unique(a_ids, return_inverse=True)
    order = np.lexsort((a_group, a_row))
    by_id = Rows(np.searchsorted(a_row[order], np.arange(len(a_known) + 1)), a_group[order], np.ones(len(order), dtype=np.int64))
    groups = int(b_group[-1]) + 1
    by_group = Rows(np.searchsorted(b_group, np.arange(groups + 1)), b_ids, np.ones(len(b_ids), dtype=np.int64))
    row, column, value = product(by_id, by_group)
    return a_known[row] * PAIR_BASE + column, value


@lru_cache(maxsize=1)
def _names(count: int) -> list[str]:
    """Decimal ids, each followed by what may follow it: ',', '|' or ';'."""
    return [f"{i}{mark}" for i in range(count) for mark in ",|;"]


def groups_text(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, count: int) -> str:
    """Groups in order, as 'a1,a2|b1;a3|b2,b3'; ids are below ``count``."""
    names = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    # A group's tokens of A stand after all earlier groups, those of B after them.
    names[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group, "left")] = 3 * a_ids + np.append(np.diff(a_group), 1)
    names[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = 3 * b_ids + 2 * np.append(np.diff(b_group), 1)
    return "".join(map(_names(count).__getitem__, names.tolist()))[:-1]


def align(text: str | None, a_ids: list[int], b_ids: list[int], a_bytes: list[bytes], b_bytes: list[bytes]):
    """(ids, ids, group of each, group of each, ends, ends), or None if the tokens aren't the text after a space."""
    if not text or b"".join(map(b_bytes.__getitem__, b_ids)) != (whole := f" {text}".encode()):
        return None
    if b"".join(map(a_bytes.__getitem__, a_ids)) != whole:
        return None
    ends = [np.cumsum([len(content[i]) for i in ids]) for ids, content in ((a_ids, a_bytes), (b_ids, b_bytes))]
    common = np.intersect1d(*ends, assume_unique=True)
    return np.array(a_ids), np.array(b_ids), np.searchsorted(common, ends[0]), np.searchsorted(common, ends[1]), *ends


_ALIGNED = (
    "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, pairs ARRAY<BIGINT>, times ARRAY<BIGINT>"
)


def align_tokens(
    docs: DataFrame, text: str = "text", key: str = "doc_id", by_groups: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens of every document in both vocabularies and what links them.

    A is the byte-level vocabulary, reading a space and the text; B is the
    piece vocabulary, which adds that space itself.  Columns: row (a number of
    its own), key, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that
    overlap; with ``by_groups`` pairs that stand in one group), groups (their
    ids as 'a1,a2|b1;a3|b2,b3'), and the distinct pairs of ids among the links
    with how often each occurs.

    One row per row of ``docs``, repeated and NULL keys included.  NULL and
    empty texts, and texts that either vocabulary can't give back byte for
    byte, have no tokens: zeros, an empty string and empty lists.
    """
    kind = docs.schema[key].dataType

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, (model, b_bytes) = token_bytes(tokenizer_dir), piece_model(tokenizer_dir)
        count = max(len(a_bytes), len(b_bytes))
        for batch in batches:
            row = 0
            for texts in text_lists(batch["text"]):
                for begin, end in spans(texts):
                    rows = []
                    for content in texts[begin:end]:
                        a_ids = encode(f" {content}", tokenizer_dir, plain=True) if content else []
                        b_ids = model.encode(content) if content else []
                        found = align(content, a_ids, b_ids, a_bytes, b_bytes)
                        if found is None:
                            rows.append((0, 0, 0, 0, "", [], []))
                            continue
                        a_ids, b_ids, a_group, b_group, a_ends, b_ends = found
                        if by_groups:
                            pairs, times = group_links(a_ids, b_ids, a_group, b_group)
                        else:
                            a, b = overlap_links(a_ends, b_ends)
                            pairs, times = np.unique(a_ids[a] * PAIR_BASE + b_ids[b], return_counts=True)
                        groups = groups_text(a_ids, b_ids, a_group, b_group, count)
                        rows.append((len(a_ids), len(b_ids), a_group[-1] + 1, times.sum(), groups, pairs, times))
                    columns = [pa.array(list(column)) for column in zip(*rows)]
                    columns[5:] = [column.cast(pa.list_(pa.int64())) for column in columns[5:]]
                    ids = [batch[name].slice(row, end - begin) for name in ("row", "key")]
                    yield pa.RecordBatch.from_arrays(
                        [*ids, *columns], names=["row", "key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
                    )
                    row += end - begin

    narrow = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(aligned, f"row BIGINT, key {kind.simpleString()}, {_ALIGNED}").withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus each pair of ids has: pair, a_id, b_id, count, is_best.

    ``is_best`` marks the pairs whose count is the highest of their B id, ties
    included.  ``aligned`` is a written result of ``align_tokens``.
    """
    listed = aligned.select(F.inline(F.arrays_zip("pairs", "times")))
    counts = listed.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    counts = counts.select(
        "pair",
        F.floor(F.col("pair") / PAIR_BASE).alias("a_id"),
        (F.col("pair") % PAIR_BASE).alias("b_id"),
        "count",
    )
    counts = materialize(counts, "pair-counts")
    best = counts.groupBy("b_id").agg(F.max("count").alias("best"))
    return counts.join(best, "b_id").select("pair", "a_id", "b_id", "count", (F.col("count") == F.col("best")).alias("is_best"))


def link_support(aligned: DataFrame, counts: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How well the corpus supports each document's links: row, n_best, count_sum.

    ``n_best`` counts links whose pair ``is_best``, ``count_sum`` adds up the
    pairs' counts.  Documents without links are left out.  The most frequent
    pairs go to every task; only rarer ones are shuffled to meet their count.
    ``aligned`` and ``counts`` are written tables.
    """
    listed = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = lambda rows: rows.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    wanted = counts.select("pair", "count", "is_best")
    if counts.count() <= frequent_pairs:
        return sums(listed.join(F.broadcast(wanted), "pair"))
    frequent = materialize(wanted.orderBy(F.desc("count")).limit(frequent_pairs), "frequent-pairs")
    rare = listed.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(wanted, "pair")
    parts = sums(listed.join(F.broadcast(frequent), "pair")).unionByName(sums(rare))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
