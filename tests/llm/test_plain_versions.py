"""Mixing, grading, outlier limits and best-fit packing against plain versions or held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import grades, mixing, outliers
from encore.llm.bins import best_fit_decreasing


def plain_targets(sizes, weights, max_epochs):
    """Share by weight, cut sources at their limit and share the excess again until none is above."""
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if share[s] > max_epochs * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = float(max_epochs * sizes[s])
            left -= target[s]
        free -= above
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_takes_what_a_plain_draw_takes(spark, seed):
    rng = random.Random(seed)
    # One source holds most documents; some are too small for their weight.
    sources = ["b", "a", "é", "c", None, "B"]
    rows = []
    for i in range(500):
        text = "w " * rng.choice([0, 1, 5, 40, 300]) + "#$ 12 " * rng.randint(0, 3)
        rows.append((i, text if i % 50 else None, rng.choices(sources, [70, 1, 4, 2, 1, 9])[0]))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    found = {r.doc_id: r for r in mixing.mix_report(docs).collect()}
    draws = {r.doc: r.draw for r in docs.select(*mixing._keyed(docs, "text", "source", "doc_id", 42)).collect()}

    sizes = {}
    for i, text, source in rows:
        assert found[i].size == len((text or "").split())
        sizes[source] = sizes.get(source, 0) + found[i].size
    in_turn = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = plain_targets(sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(in_turn)}, 3)
    for source, size in sizes.items():
        own = sorted((draws[i], i) for i, _, s in rows if s == source)
        epochs = int(targets[source] // size)
        rest, before = targets[source] - epochs * size, 0
        for _, i in own:
            assert found[i].target == pytest.approx(targets[source])
            # A document is in when its middle lies within the rest.
            inside = rest > 0 and before + found[i].size / 2 <= rest
            assert found[i].taken == found[i].size * (epochs + inside)
            before += found[i].size


def test_draws_favour_clean_texts(spark):
    rows = spark.range(20_000).select("id", F.lit("s").alias("source"), F.when(F.col("id") % 2 == 0, "plain words").otherwise("#### #### ####").alias("text"))
    means = rows.select("text", *mixing._keyed(rows, "text", "source", "id", 1)).groupBy("text").agg(F.avg("draw")).collect()
    assert dict(map(tuple, means)) == pytest.approx({"plain words": 1.0, "#### #### ####": 1 / mixing.MIN_QUALITY}, rel=0.05)


def test_best_fit_fills_bins_like_a_plain_search():
    rng = random.Random(4)
    for capacity in (1, 7, 64, 2048):
        for count in (0, 1, 300):
            sizes = [rng.choice([rng.randint(1, capacity), max(1, capacity // 3)]) for _ in range(count)]
            plain = []
            for size in sorted(sizes, reverse=True):
                fitting = [b for b in plain if capacity - b[0] >= size]
                if fitting:
                    max(fitting)[0] += size
                else:
                    plain.append([size])
            bins, offsets = best_fit_decreasing(np.array(sizes, dtype=np.int64), capacity)
            fill = {}
            for at, number, size in sorted(zip(offsets.tolist(), bins.tolist(), sizes)):
                assert at == fill.get(number, 0)  # no gap and no overlap
                fill[number] = at + size
            assert sorted(fill.values()) == sorted(b[0] for b in plain)


def test_few_telling_words_decide_the_grade_of_unseen_texts():
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(3000)]
    telling = {0: ["zzgarbage", "qqnoise"], 1: ["rude", "nasty", "mean"]}  # made-up marks of the lower grades
    texts, marks = [], []
    for _ in range(2500):
        grade = rng.choices([0, 1, 2], [1, 1, 8])[0]
        words = rng.choices(vocabulary, k=rng.randint(20, 200)) + rng.choices(telling.get(grade, vocabulary), k=3)
        rng.shuffle(words)
        texts.append(" ".join(words))
        marks.append(grade)
    features, marks = list(grades.text_features(texts)), np.array(marks)
    model = grades.fit_grades(features[:2000], marks[:2000])
    good = model.tails(np.array([model.weights[f].sum() for f in features[2000:]]))[:, 1] >= 0.7  # as document_grades selects
    unseen = marks[2000:]
    assert good[unseen == 2].mean() >= 0.97
    assert good[unseen < 2].mean() <= 0.1


def test_limits_fit_normal_statistics():
    """The estimate from the nearest three quarters has the covariance of all."""
    rng, size = np.random.default_rng(6), len(outliers.STATISTICS)
    points = rng.normal(size=(200_000, size))
    squares = (points**2).sum(axis=1)
    inner = points[squares <= np.quantile(squares, outliers.SUPPORT)]
    assert outliers.WIDENING * inner.var(axis=0) == pytest.approx(np.ones(size), rel=0.03)
    assert (squares > outliers.CUTOFF).mean() == pytest.approx(0.001, abs=0.0004)
