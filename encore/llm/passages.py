"""Find and remove long passages that several documents share.

A sparse suffix array: of all suffixes of the texts only those are kept that
start at a minimiser, a position chosen by its content, so that copies of a
passage keep the same ones.  The kept suffixes are sorted, and each is compared
with its neighbour of the document before it: where both begin alike, the match
is extended to the left and to the right.  Windows of LEAST_WORDS words that no
extension covers, because only a document further off has them, are looked up
by hash.

Every window holds the beginning of the kept suffix that its own words choose,
so no shared passage of LEAST_WORDS words or more is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.llm.prefilter import split_by_keys
from encore.llm.words import LIST_ROWS, blocks
from encore.plans.common import materialize

LEAST_WORDS = 50
STRIDE = 16
#: Words that choose the kept positions.
SEED_WORDS = 8


def minimisers(hashes: np.ndarray, stride: int) -> np.ndarray:
    """For each run of ``stride`` hashes, the position of the smallest; the first of equal ones."""
    runs = np.lib.stride_tricks.sliding_window_view(hashes, stride)
    return runs.argmin(axis=1) + np.arange(len(runs))


def _suffixes(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Kept suffixes of a block of texts at a time, with the windows that chose them.

    For each suffix the document, the hash of its beginning, the position of
    its first window and how many words later the suffix starts; then the hashes
    of all windows, and where those of each suffix start in them.
    """
    compared = least_words - STRIDE + 1
    for batch in batches:
        for row in range(0, len(batch), LIST_ROWS):
            part = batch.slice(row, LIST_ROWS)
            docs = part["doc"].to_numpy()
            for begin, end, words in blocks(part["text"].to_pylist()):
                seeds, starts, windows = words.windows(SEED_WORDS), words.windows(compared), words.windows(least_words)
                found, total = [], 0
                for i in range(end - begin):
                    first, count = words.first[i], words.first[i + 1] - words.first[i] - least_words + 1
                    if count > 0:
                        chosen = minimisers(seeds[first : first + count + STRIDE - 1], STRIDE)
                        position = np.flatnonzero(np.diff(chosen, prepend=-1))
                        beginning = starts[first + chosen[position]]
                        anchor = chosen[position] - position
                        found.append((docs[begin + i], len(position), beginning, position, anchor, windows[first : first + count], position + total))
                        total += count
                if found:
                    doc, count, *arrays = zip(*found)
                    beginning, position, anchor, hashes, offset = map(np.concatenate, arrays)
                    yield np.repeat(doc, count), beginning.astype(np.int64), position, anchor, hashes.astype(np.int64), np.append(offset, total)


def _beginnings(least_words: int):
    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, beginning, *_ in _suffixes(batches, least_words):
            yield pa.record_batch([pa.array(beginning), pa.array(doc)], names=["beginning", "doc"])

    return beginnings


def _windows(least_words: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, beginning, position, anchor, hashes, offset in _suffixes(batches, least_words):
            listed = pa.ListArray.from_arrays(pa.array(offset, pa.int32()), pa.array(hashes))
            places = [pa.array(place, pa.int32()) for place in (position, anchor)]
            yield pa.record_batch([pa.array(beginning), pa.array(doc), *places, listed], names=["beginning", "doc", "first", "anchor", "windows"])

    return windows


_EXTENDED = (
    "doc BIGINT, start INT, end INT, from_doc BIGINT, shift INT, checksum BIGINT, places ARRAY<INT>, loose ARRAY<BIGINT>"
)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend the match of each sorted suffix with its neighbour of the document before.

    For each suffix the run of its windows (start to end) that the neighbour
    has too, and ``loose``, those it hasn't.  The first suffixes of a batch have
    no neighbour at hand, so their windows are loose.
    """
    for batch in batches:
        beginning, doc, first, anchor = (batch[c].to_numpy() for c in ("beginning", "doc", "first", "anchor"))
        size, windows = batch["windows"].value_lengths().to_numpy(), batch["windows"].flatten().to_numpy()
        begin, count = np.cumsum(size) - size, len(doc)
        fresh = np.append(True, (beginning[1:] != beginning[:-1]) | (doc[1:] != doc[:-1]))
        near = np.maximum.accumulate(np.where(fresh, np.arange(count), 0)) - 1
        has_near = (near >= 0) & (beginning[near] == beginning)
        # Windows at the same distance from where both suffixes start.
        row = np.repeat(np.arange(count), size)
        place = np.arange(len(windows)) - begin[row]
        other = place - anchor[row] + anchor[near[row]]
        inside = has_near[row] & (other >= 0) & (other < size[near[row]])
        same = inside & (windows[np.where(inside, begin[near[row]] + other, 0)] == windows)
        matched = np.add.reduceat(same.astype(np.int64), begin)
        start = first + np.minimum.reduceat(np.where(same, place, len(windows)), begin)
        found = matched > 0
        ends = np.append(0, np.cumsum(size - matched))
        null = lambda values, kind: pa.array(np.where(found, values, 0), kind, mask=~found)
        lists = [pa.array((first[row] + place)[~same], pa.int32()), pa.array(windows[~same])]
        yield pa.record_batch(
            [
                pa.array(doc),
                null(start, pa.int32()),
                null(start + matched - 1, pa.int32()),
                null(doc[near], pa.int64()),
                null(first + anchor - first[near] - anchor[near], pa.int32()),
                null(np.bitwise_xor.reduceat(np.where(same, windows, 0), begin), pa.int64()),
                *[pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values) for values in lists],
            ],
            names=["doc", "start", "end", "from_doc", "shift", "checksum", "places", "loose"],
        )


def shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Passages that also stand in a document with a smaller key.

    Columns: key, start, n_words, copied_from (one of those keys),
    copied_start and checksum (of the passage's windows); starts count words from 0.  Passages match word for word,
    white space aside, and have ``least_words`` or more.  Every run of
    ``least_words`` words that a smaller key has too is in one of them; where
    its parts were found in different documents, passages overlap.  The first
    document with a passage has no row for it, so every passage is left once
    if all rows are cut out.

    Keys are integers; rows that repeat a key are one document, rows with a
    NULL key or text take no part.  Repeats inside one document don't count.
    ``docs`` is read twice.
    """
    narrow = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    narrow = narrow.where("doc IS NOT NULL AND text IS NOT NULL")
    # Minima are combined inside tasks, so a passage that very many documents share is no large group.
    several = lambda rows, by, first: rows.groupBy(by).agg(first.alias("from"), F.max("doc").alias("last"))
    beginnings = narrow.mapInArrow(_beginnings(least_words), "beginning BIGINT, doc BIGINT")
    beginnings = several(beginnings, "beginning", F.min("doc")).where("from < last").select("beginning")
    beginnings = materialize(beginnings, "passage-beginnings")
    schema = "beginning BIGINT, doc BIGINT, first INT, anchor INT, windows ARRAY<BIGINT>"
    kept = narrow.mapInArrow(_windows(least_words), schema)
    possible, _ = split_by_keys(kept, beginnings, "beginning")
    order = ["beginning", "doc", "first"]
    suffixes = possible.join(beginnings, "beginning", "left_semi").repartitionByRange(*order).sortWithinPartitions(*order)
    suffixes = materialize(suffixes.select("beginning", "doc", "first", "anchor", "windows").mapInArrow(_extend, _EXTENDED), "passage-suffixes")

    loose = suffixes.select("doc", F.inline(F.arrays_zip("places", "loose"))).toDF("doc", "position", "window")
    firsts = several(loose, "window", F.min(F.struct("doc", "position"))).where("from.doc < last")
    firsts = materialize(firsts.select("window", "from"), "passage-firsts")
    looked_up = loose.join(firsts, "window").where("doc > from.doc").select(
        "doc",
        F.col("from.doc").alias("from_doc"),
        (F.col("position") - F.col("from.position")).alias("shift"),
        F.col("position").alias("start"),
        F.col("position").alias("end"),
        F.col("window").alias("checksum"),
    )
    matches = looked_up.unionByName(suffixes.where("from_doc IS NOT NULL").select(looked_up.columns))
    # Runs of the same two texts at the same distance that follow each other are one passage.
    along = Window.partitionBy("doc", "from_doc", "shift").orderBy("start", "end")
    before = F.lag("end").over(along)
    again = F.coalesce((F.lag("start").over(along) == F.col("start")) & (before == F.col("end")), F.lit(False))
    opens = F.coalesce(F.col("start") > before + 1, F.lit(True)).cast("int")
    runs = matches.select("*", again.alias("again"), opens.alias("opens")).withColumn("run", F.sum("opens").over(along)).where("NOT again")
    found = runs.groupBy("doc", "from_doc", "shift", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.bit_xor("checksum").alias("checksum")
    )
    return found.select(
        F.col("doc").alias(key),
        "start",
        (F.col("end") - F.col("start") + least_words).alias("n_words"),
        F.col("from_doc").alias("copied_from"),
        (F.col("start") - F.col("shift")).alias("copied_start"),
        "checksum",
    )


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, cuts: pd.Series, least_words: pd.Series) -> pd.Series:
    """Texts without the given word spans; unchanged where there are none.

    Spans whose checksum differs are of another text with the same key.
    """
    size = int(least_words.iloc[0]) if len(least_words) else 0
    out = texts.tolist()
    chosen = [i for i, spans in enumerate(cuts) if spans is not None and isinstance(out[i], str)]
    for begin, end, words in blocks([out[i] for i in chosen]):
        windows = words.windows(size).astype(np.int64)
        for i, place in enumerate(chosen[begin:end]):
            first, last = words.first[i], words.first[i + 1]
            gone = np.zeros(last - first + 1, dtype=np.int64)
            for cut in cuts.iloc[place]:
                start, stop = cut["start"], cut["start"] + cut["n_words"]
                inside = windows[first + start : first + stop - size + 1]
                if stop <= last - first and np.bitwise_xor.reduce(inside) == cut["checksum"]:
                    gone[start] += 1
                    gone[stop] -= 1
            edges = np.flatnonzero(np.diff(np.cumsum(gone[:-1]) == 0, prepend=False, append=False))
            raw, offset = out[place].encode("utf-8", "surrogatepass"), words.text_start[i]
            kept = [
                raw[words.start[first + a] - offset : words.end[first + b - 1] - offset]
                for a, b in zip(edges[0::2], edges[1::2])
            ]
            out[place] = b"\n".join(kept).decode("utf-8", "surrogatepass")
    return pd.Series(out, dtype=object)


# Each text is cut once, though a filter and the result use it.
_cut = _cut.asNondeterministic()


def without_shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with each shared passage left only in the document with the smallest key.

    What remains of a cut text is joined by line breaks; documents that were
    nothing but copies are dropped.  All other rows and columns are unchanged.
    Rows that repeat a key may have different texts: each loses what it shares
    with documents of smaller keys.
    """
    found = shared_passages(docs, least_words, text, key)
    cuts = found.groupBy(F.col(key).alias("cut_doc")).agg(F.collect_list(F.struct("start", "n_words", "checksum")).alias("cuts"))
    cuts = materialize(cuts, "passage-cuts")
    matched, others = split_by_keys(docs, cuts.select(F.col("cut_doc").cast(docs.schema[key].dataType)), key)
    rows = matched.select(F.struct("*").alias("row"), F.col(key).cast("bigint").alias("cut_doc"))
    # The new text is a field of the row, so clashing names can't arise; computed once for filter and result.
    fresh = _cut(F.col("row")[text], F.col("cuts"), F.lit(least_words)).alias("fresh")
    joined = rows.join(cuts, "cut_doc", "left").select("row", F.col("cuts").isNotNull().alias("is_cut"), fresh)
    kept = joined.where(~F.col("is_cut") | F.coalesce(F.col("fresh") != "", F.lit(False)))
    kept = kept.select([F.col("fresh").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
    return others.unionByName(kept)
