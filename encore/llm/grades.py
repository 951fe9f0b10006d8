"""Grade documents with an ordinal regression on hashed text features.

A cumulative-link model: one weight per hashed feature, shared by all grades,
and ordered thresholds between them.  It gives each document an expected grade
and the probability of reaching the grade that a selection asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import NOT_ALPHANUMERIC, NOT_MARKS, Words, mix, spans

FEATURE_BITS = 20
#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 12_000
#: Features in fewer documents of the sample are left out.
LEAST_DOCUMENTS = 8
EPOCHS = 12
BATCH = 64
#: Step size of the first epoch.
RATE = 0.5
PENALTY = 1e-4
#: Slope that a feature's weight must overcome, so that only telling features get one.
SPARSITY = 1e-3


def text_features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Distinct hashed features of each text.

    They are its lower-cased words, its runs of punctuation and symbols, and
    how much it repeats itself, shouts and uses such runs, in tenths.
    """
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    tenths = mix(np.arange(1, 34, dtype=np.uint64)) & mask
    for begin, end in spans(texts):
        words = Words(texts[begin:end], lower=True, ends=NOT_ALPHANUMERIC)
        marks = Words(texts[begin:end], ends=NOT_MARKS)
        upper = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])
        for i in range(end - begin):
            own = words.hash[words.first[i] : words.first[i + 1]]
            runs = marks.hash[marks.first[i] : marks.first[i + 1]]
            distinct = np.unique(own)
            length = max(1, words.text_start[i + 1] - words.text_start[i])
            shares = (
                len(distinct) / max(1, len(own)),
                (upper[words.text_start[i + 1]] - upper[words.text_start[i]]) / length,
                min(1.0, len(runs) / max(1, len(own))),
            )
            levels = [tenths[11 * k + int(10 * share)] for k, share in enumerate(shares)]
            yield np.unique(np.concatenate([distinct & mask, mix(np.unique(runs)) & mask, levels])).astype(np.int32)


@dataclass
class GradeModel:
    """Feature weights and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: list[float]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade but the lowest, or a higher one; one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, seed: int = 7) -> GradeModel:
    """Fit the model to documents' features and grades by adaptive gradient steps."""
    levels, target = np.unique(np.asarray(grades, dtype=np.float64), return_inverse=True)
    size = 1 << FEATURE_BITS
    if len(levels) < 2:
        return GradeModel(np.zeros(size, np.float32), np.zeros(0), levels.tolist())
    seen = np.bincount(np.concatenate(features), minlength=size)
    usual = np.flatnonzero(seen >= min(LEAST_DOCUMENTS, max(1, len(features) // 50)))
    position = np.full(size, len(usual), dtype=np.int64)
    position[usual] = np.arange(len(usual))
    rows = [p[p < len(usual)] for p in (position[f] for f in features)]
    weights, sums = np.zeros(len(usual)), np.full(len(usual), 1e-3)
    # Thresholds start where they give the grades' shares.
    above = np.array([(target >= k).mean() for k in range(1, len(levels))])
    thresholds, threshold_sums = -np.log(above / (1 - above)), np.full(len(levels) - 1, 1e-3)
    rng = np.random.default_rng(seed)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for epoch in range(EPOCHS):
        order, rate = rng.permutation(len(rows)), RATE / (1 + epoch / 4)
        for begin in range(0, len(order), BATCH):
            some = order[begin : begin + BATCH]
            counts = np.array([len(rows[i]) for i in some])
            index = np.concatenate([rows[i] for i in some])
            owner = np.repeat(np.arange(len(some)), counts)
            score = np.bincount(owner, weights=weights[index], minlength=len(some))
            # P(grade = k) = F(upper - score) - F(lower - score)
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            low, high = edges[target[some]], edges[target[some] + 1]
            f_low = np.where(np.isinf(low), 0.0, sigmoid(low - score))
            f_high = np.where(np.isinf(high), 1.0, sigmoid(high - score))
            # With the logistic link the slope of -log P(grade) is simple.
            by_score = 1 - f_low - f_high
            slope = np.bincount(index, weights=by_score[owner], minlength=len(weights)) / len(some)
            slope += PENALTY * weights
            sums += slope**2
            step = rate / np.sqrt(sums)
            weights -= step * slope
            weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
            gap = np.maximum(f_high - f_low, 1e-9)
            by_threshold = np.zeros(len(thresholds))
            np.add.at(by_threshold, np.minimum(target[some], len(thresholds) - 1), np.where(np.isinf(high), 0, -f_high * (1 - f_high) / gap))
            np.add.at(by_threshold, np.maximum(target[some] - 1, 0), np.where(np.isinf(low), 0, f_low * (1 - f_low) / gap))
            by_threshold /= len(some)
            threshold_sums += by_threshold**2
            thresholds = np.maximum.accumulate(thresholds - rate * by_threshold / np.sqrt(threshold_sums))
    full = np.zeros(size, dtype=np.float32)
    full[usual] = weights
    return GradeModel(full, thresholds, levels.tolist())


def learn_grades(
    docs: DataFrame, labels: DataFrame, grade: str = "grade", text: str = "text", key: str = "doc_id", sample_rows: int = SAMPLE_ROWS
) -> GradeModel:
    """Fit on at most ``sample_rows`` labelled documents, those with the smallest hashed keys.

    Rows with a NULL grade or text teach nothing.
    """
    chosen = labels.select(F.col(key).alias("key"), F.col(grade).cast("double").alias("grade")).where("grade IS NOT NULL")
    chosen = chosen.orderBy(F.xxhash64(F.lit(11), F.col("key")), "key", "grade").limit(sample_rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [f.tobytes() for f in text_features(batch["text"].tolist())]
            yield pd.DataFrame({"key": batch["key"].astype(str), "grade": batch["grade"], "features": found})

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    # The sample is bounded by sample_rows, so its keys are small enough to broadcast.
    rows = texts.join(F.broadcast(chosen), "key").mapInPandas(features, "key STRING, grade DOUBLE, features BINARY").toPandas()
    rows = rows.sort_values(["key", "grade"], ignore_index=True)
    if rows.empty:
        return GradeModel(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(0), [])
    return fit_grades([np.frombuffer(f, dtype=np.int32) for f in rows["features"]], rows["grade"].to_numpy())


def grade_documents(
    docs: DataFrame, model: GradeModel, least_grade: float, least_probability: float = 0.5, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Score every whole text: key, expected_grade, tail_probability, selected.

    tail_probability is that of ``least_grade`` or better; ``selected`` says
    whether it reaches ``least_probability``.  A NULL text has NULL scores and
    is not selected, an empty one is graded by what is known of such texts.
    Without any labelled document all scores are NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        grades = np.array(known.grades)
        for batch in batches:
            texts = batch["text"].tolist()
            scores = np.array([known.weights[f].sum() for f in text_features(texts)], dtype=np.float64)
            if len(grades):
                tails = known.tails(scores)
                expected = grades[0] + tails @ np.diff(grades)
                # The lowest grade that is good enough; P = 1 for the first, 0 for none.
                place = int(np.searchsorted(grades, least_grade))
                tail = np.ones(len(texts)) if place == 0 else tails[:, place - 1] if place < len(grades) else np.zeros(len(texts))
            else:
                expected = tail = np.full(len(texts), np.nan)
            missing = batch["text"].isna().to_numpy()
            out = pd.DataFrame({"key": batch["key"]})
            out["expected_grade"] = pd.Series(expected).mask(missing | np.isnan(expected))
            out["tail_probability"] = pd.Series(tail).mask(missing | np.isnan(tail))
            yield out

    scored = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        score, f"key {kind}, expected_grade DOUBLE, tail_probability DOUBLE"
    )
    number = lambda name: F.when(~F.isnan(name), F.col(name)).alias(name)
    scored = scored.select(F.col("key").alias(key), number("expected_grade"), number("tail_probability"))
    return scored.withColumn("selected", F.coalesce(F.col("tail_probability") >= least_probability, F.lit(False)))
