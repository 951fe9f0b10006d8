"""Write documents as packed token-id matrices for a training loader.

Each task packs the documents it reads, a bounded number of tokens at a time,
best-fit-decreasing; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.bins import best_fit_decreasing
from encore.llm.tokens import cut_points, token_ids

LENGTH = 2048
#: Tokens that a task holds and packs at a time; a longer document makes it hold more.
BLOCK_TOKENS = 2_000_000

SCHEMA = (
    "n_tokens INT, input_ids BINARY, position_ids BINARY, cu_seqlens ARRAY<INT>, "
    "doc_ids ARRAY<BIGINT>, doc_starts ARRAY<BIGINT>"
)


def _matrix(pieces: list[np.ndarray], owners: list[tuple], length: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    """Pack pieces and lay them out in rows of ``length`` ids."""
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    bins, offsets = best_fit_decreasing(sizes, length)
    order = np.lexsort((offsets, bins))
    edges = np.flatnonzero(np.diff(bins[order], prepend=-1, append=-1))
    for begin in range(0, len(edges) - 1, 512):
        columns: list[list] = [[] for _ in range(6)]
        for first, last in zip(edges[begin : begin + 512], edges[begin + 1 : begin + 513]):
            items = order[first:last]
            ids = np.full(length, pad_id, dtype="<u4")
            positions = np.zeros(length, dtype="<u4")
            for i in items:
                at = slice(offsets[i], offsets[i] + sizes[i])
                ids[at] = pieces[i]
                positions[at] = np.arange(sizes[i])
            ends = np.cumsum(sizes[items])
            row = (
                int(ends[-1]),
                ids.tobytes(),
                positions.tobytes(),
                [0, *ends.tolist()],
                [owners[i][0] for i in items],
                [owners[i][1] for i in items],
            )
            for column, value in zip(columns, row):
                column.append(value)
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        names = ["n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"]
        yield pa.RecordBatch.from_arrays(arrays, names)


def token_sequences(
    docs: DataFrame,
    length: int = LENGTH,
    text: str = "text",
    key: str = "doc_id",
    end_id: int = 0,
    pad_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per packed sequence of ``length`` token ids.

    input_ids and position_ids are rows of little-endian unsigned 32-bit
    integers (``numpy.frombuffer(value, "<u4")``), padded behind n_tokens.
    Positions restart at 0 in every segment; cu_seqlens holds the cumulative
    segment lengths from 0 on.  doc_ids and doc_starts say which document each
    segment belongs to and where in it the segment starts, so joining a
    document's segments by start gives back all its ids.

    Each document ends with ``end_id``; a NULL or empty text is that id alone.
    Documents longer than a sequence are cut, nothing is dropped.  Repeated
    rows are documents of their own; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, owners, held = [], [], 0
        for batch in batches:
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(content.as_py(), tokenizer_dir, end_id)
                starts = cut_points(len(ids), length)
                for start, end in zip(starts, [*starts[1:], len(ids)]):
                    pieces.append(ids[start:end])
                    owners.append((doc, start))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from _matrix(pieces, owners, length, pad_id)
                    pieces, owners, held = [], [], 0
        if pieces:
            yield from _matrix(pieces, owners, length, pad_id)

    return docs.select(F.col(key).cast("bigint"), F.col(text)).mapInArrow(pack, SCHEMA)
