"""Identify languages by how well each one's character statistics compress a text.

Every language has a tree of byte contexts with counts (prediction by partial
matching).  A byte is coded in the longest context that is known; where that
context never saw the byte, an escape is paid and the next shorter one is
asked.  The language with the shortest code for the whole text wins.  The
counts stay as learned while texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
#: Training texts per language, at most.
SAMPLE_TEXTS = 250
#: Characters scored together, and bytes whose contexts are looked up at once: a text of any length takes bounded memory.
BATCH_CHARS = 2 << 20
BLOCK_BYTES = 1 << 18
UNKNOWN = "und"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class GramTable:
    """Row numbers of known byte strings, in an open-addressed hash table."""

    def __init__(self, grams: np.ndarray) -> None:
        self.bits = max(8, int(len(grams) * 6).bit_length())
        self.slots = np.full(1 << self.bits, -1, dtype=np.int32)
        self.grams = grams
        left, step = np.arange(len(grams)), 0
        while len(left):
            slot = self._slot(grams[left], step)
            _, first = np.unique(slot, return_index=True)
            first = first[self.slots[slot[first]] < 0]
            self.slots[slot[first]] = left[first]
            left = np.delete(left, first)
            step += 1
        self.steps = step

    def _slot(self, grams: np.ndarray, step: int) -> np.ndarray:
        home = (grams * _MULTIPLIER) >> np.uint64(64 - self.bits)
        return ((home + np.uint64(step)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def rows(self, grams: np.ndarray) -> np.ndarray:
        """Row of each gram, -1 where it is unknown."""
        found = np.full(len(grams), -1, dtype=np.int32)
        if not len(self.grams):
            return found
        left = np.arange(len(grams))
        for step in range(self.steps):
            at = self.slots[self._slot(grams[left], step)]
            same = (at >= 0) & (self.grams[at] == grams[left])
            found[left[same]] = at[same]
            left = left[(at >= 0) & ~same]
            if not len(left):
                break
        return found


@dataclass
class LanguageModel:
    """Code lengths in bits, per context order, for all languages at once.

    ``codes[k]`` holds, for each known byte with its k preceding ones, what
    the byte costs in every language; ``escapes[k]`` what leaving a context of
    k bytes costs.
    """

    languages: list[str]
    codes: list[tuple[GramTable, np.ndarray]]
    escapes: list[tuple[GramTable, np.ndarray]]


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the lower-cased texts with its ORDER predecessors, as one number, and the place of its text.

    Texts have ORDER blanks before them.  They come in blocks of BLOCK_BYTES.
    """
    joined, begins = bytearray(), []
    for text in texts:
        begins.append(len(joined))
        joined += b" " * ORDER
        joined += text.lower().encode("utf-8", "surrogatepass")
    data, begins = np.frombuffer(joined, dtype=np.uint8), np.array(begins, dtype=np.int64)
    for begin in range(ORDER, len(data), BLOCK_BYTES):
        end = min(begin + BLOCK_BYTES, len(data))
        gram = np.zeros(end - begin, dtype=np.uint64)
        for back in range(ORDER, -1, -1):
            gram = (gram << np.uint64(8)) | data[begin - back : end - back]
        place = np.arange(begin, end)
        owner = np.searchsorted(begins, place, side="right") - 1
        own = place - begins[owner] >= ORDER
        yield gram[own], owner[own]


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their times."""
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, weights=times, minlength=len(found))


def count_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of some texts and how often each occurs."""
    blocks = [np.unique(gram, return_counts=True) for gram, _ in _grams(texts)]
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0)
    return _summed(*map(np.concatenate, zip(*blocks)))


def fit_languages(grams: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """The model of each language's ``count_grams``, for contexts of every length up to ORDER."""
    languages = sorted(grams)
    if not languages:
        return LanguageModel([], [], [])
    last = lambda full, k: full & np.uint64((1 << 8 * (k + 1)) - 1)
    counts = [[_summed(last(full, k), times) for k in range(ORDER + 1)] for full, times in map(grams.get, languages)]
    codes: list[tuple[GramTable, np.ndarray]] = []
    escapes: list[tuple[GramTable, np.ndarray]] = []
    for k in range(ORDER + 1):
        grams = np.unique(np.concatenate([c[k][0] for c in counts]))
        contexts = np.unique(grams >> np.uint64(8))
        if k:
            shorter, cost = codes[k - 1]
            bits = cost[shorter.rows(grams & np.uint64((1 << 8 * k) - 1))].astype(np.float64)
        else:
            bits = np.full((len(grams), len(languages)), 8.0)
        leave = np.zeros((len(contexts), len(languages)))
        for column, by_order in enumerate(counts):
            known, times = by_order[k]
            context, place = np.unique(known >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(place, weights=times), np.bincount(place)
            leave[np.searchsorted(contexts, context), column] = -np.log2(kinds / (total + kinds))
            bits[:, column] += leave[np.searchsorted(contexts, grams >> np.uint64(8)), column]
            bits[np.searchsorted(grams, known), column] = -np.log2(times / (total + kinds)[place])
        codes.append((GramTable(grams), bits.astype(np.float32)))
        escapes.append((GramTable(contexts), leave.astype(np.float32)))
    return LanguageModel(languages, codes, escapes)


def code_lengths(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Bits that each text takes in each language; one row per text."""
    total = np.zeros((len(texts), len(model.languages)))
    for gram, owner in _grams(texts):
        if len(gram):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[first]] += np.add.reduceat(_byte_costs(gram, model), first, axis=0, dtype=np.float64)
    return total


def _byte_costs(gram: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Bits of each byte in each language, after the ORDER bytes before it."""
    cost = np.zeros((len(gram), len(model.languages)), dtype=np.float32)
    left = np.arange(len(gram))
    for k in range(ORDER, -1, -1):
        own = gram[left] & np.uint64((1 << 8 * (k + 1)) - 1)
        table, bits = model.codes[k]
        row = table.rows(own)
        known = row >= 0
        cost[left[known]] += bits[row[known]]
        left, own = left[~known], own[~known]
        table, bits = model.escapes[k]
        row = table.rows(own >> np.uint64(8))
        cost[left[row >= 0]] += bits[row[row >= 0]]
    cost[left] += 8.0
    return cost


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_texts: int = SAMPLE_TEXTS
) -> LanguageModel:
    """Learn from at most ``sample_texts`` documents per language, those with the smallest hashed keys.

    Rows with a NULL text or language teach nothing.  The texts are counted
    where they are; only the counts are gathered.
    """
    order = Window.partitionBy("lang").orderBy("draw", "key")
    rows = docs.select(F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    named = rows.select("key", "lang", F.xxhash64(F.lit(5), F.col("key")).alias("draw"))
    # At most sample_texts keys per language, so small enough to broadcast.
    chosen = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_texts).select("key").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                found, times = count_grams(texts.tolist())
                yield pd.DataFrame({"lang": language, "gram": found.astype(np.int64), "times": times.astype(np.int64)})

    counted = rows.join(F.broadcast(chosen), "key", "left_semi").select("lang", "text")
    counted = counted.mapInPandas(count, "lang STRING, gram BIGINT, times BIGINT").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    by_language = counted.toArrow().to_pandas().groupby("lang")
    return fit_languages({name: (own["gram"].to_numpy(np.uint64), own["times"].to_numpy(float)) for name, own in by_language})


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: dict[str, str] | None = None) -> DataFrame:
    """Language of every whole text: lang_pred and score, beside the columns that ``keep`` maps from new to given names.

    ``score`` is the language's probability if all were equally likely before.
    A text that is NULL or has no letter is 'und' with score 0, as is every
    text under a model that learned nothing.  Ties go to the first language
    by name.
    """
    keep = keep or {}
    narrow = docs.select(*[F.col(old).alias(new) for new, old in keep.items()], F.col(text).alias("text"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            texts = batch.pop("text").tolist()
            found, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            usable = [i for i, t in enumerate(texts) if isinstance(t, str) and any(map(str.isalpha, t))]
            begin, size = 0, 0
            for n, i in enumerate(usable, 1):
                size += len(texts[i])
                if known.languages and (size >= BATCH_CHARS or n == len(usable)):
                    some = usable[begin:n]
                    bits = code_lengths([texts[j] for j in some], known)
                    best = bits.argmin(axis=1)
                    found[some] = np.array(known.languages, dtype=object)[best]
                    score[some] = 1 / np.exp2(np.clip(bits.min(axis=1)[:, None] - bits, -1000, 0)).sum(axis=1)
                    begin, size = n, 0
            yield batch.assign(lang_pred=found, score=score)

    return narrow.mapInPandas(identify, ", ".join([*kinds, "lang_pred STRING", "score DOUBLE"]))
