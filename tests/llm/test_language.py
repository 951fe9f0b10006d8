"""Code lengths against a plain model, and texts longer than a block."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import language

TEXTS = {"x": ["abab abba", "", "aabb ÄB"], "y": ["cdc ddc abc", "dd"], "z": []}


def plain_code_length(text, learned):
    """Bits of one text, a byte at a time: the longest known context first, an escape for every shorter one."""
    padded = lambda t: b" " * language.ORDER + t.lower().encode()
    seen = defaultdict(Counter)
    for data in map(padded, learned):
        for at in range(language.ORDER, len(data)):
            for k in range(language.ORDER + 1):
                seen[data[at - k : at]][data[at]] += 1
    data, bits = padded(text), 0.0
    for at in range(language.ORDER, len(data)):
        for k in range(language.ORDER, -1, -1):
            known = seen[data[at - k : at]]
            if not known:
                continue
            all_codes = sum(known.values()) + len(known)
            if data[at] in known:
                bits -= math.log2(known[data[at]] / all_codes)
                break
            bits -= math.log2(len(known) / all_codes)
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("block", [3, 1 << 18])
def test_code_lengths_equal_a_plain_model(monkeypatch, block):
    monkeypatch.setattr(language, "BLOCK_BYTES", block)
    rng = random.Random(7)
    asked = ["", "a", "abc", "ÄÖ cd"] + ["".join(rng.choice("abcd e") for _ in range(rng.randint(0, 40))) for _ in range(30)]
    model = language.fit_languages({name: language.count_grams(texts) for name, texts in TEXTS.items()})
    want = [[plain_code_length(text, TEXTS[name]) for name in model.languages] for text in asked]
    assert np.allclose(language.code_lengths(asked, model), want, atol=1e-3)


def test_learning_skips_rows_without_text(spark):
    rows = [(i, None, "x") for i in range(50)] + [(100, "abab", "x"), (101, "cdcd", "y"), (102, "eeee", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id INT, text STRING, lang STRING"), sample_texts=1)
    plain = language.fit_languages({"x": language.count_grams(["abab"]), "y": language.count_grams(["cdcd"])})
    assert model.languages == ["x", "y"]
    assert np.array_equal(language.code_lengths(["abcd"], model), language.code_lengths(["abcd"], plain))
