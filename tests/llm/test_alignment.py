"""Aligned tokens of two vocabularies, against plain loops over byte ranges."""

import random
from collections import Counter

import numpy as np

from encore.llm import alignment
from encore.llm.tokens import encode, piece_model, token_bytes

ODD = [None, "", " ", "▁x", "a\x00b", "<|endoftext|> <s>", "x" + " " * 60 + "y", "\r\n\tq", "ﬁ é中\U0001f600", "aaaa" * 400]
SCHEMA = "doc_id BIGINT, text STRING, row STRING, pairs INT"


def made_up():
    random.seed(5)
    parts = ["the", "tion", " ", "é", "7", "ing", "\n", "中", "Dog", "...", "q"]
    texts = ["".join(random.choice(parts) for _ in range(random.randrange(60))) for _ in range(40)]
    return [*enumerate(texts + ODD), (3, texts[3]), (3, "the other"), (None, "no id")]


def plain(text):
    """(ids of A, ids of B, groups, overlapping pairs of ids) of a text."""
    model, b_bytes = piece_model()
    if not text:
        return [], [], [], []
    a_ids, b_ids = encode(f" {text}", plain=True), model.encode(text)
    ranges = []
    for ids, content in ((a_ids, token_bytes()), (b_ids, b_bytes)):
        place, spans = 0, []
        for i in ids:
            spans.append((place, place + len(content[i]), i))
            place += len(content[i])
        if b"".join(content[i] for i in ids) != f" {text}".encode():
            return [], [], [], []
        ranges.append(spans)
    links = [(a, b) for s, e, a in ranges[0] for s2, e2, b in ranges[1] if s < e2 and s2 < e]
    ends = sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]})
    groups = [tuple([i for s, e, i in spans if low < e <= high] for spans in ranges) for low, high in zip([0, *ends], ends)]
    return a_ids, b_ids, groups, links


def test_product_equals_dense_matrices():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 6))
    rows = lambda m: alignment.Rows(np.append(0, np.cumsum((m > 0).sum(axis=1))), np.nonzero(m)[1], m[m > 0])
    row, column, value = alignment.product(rows(left), rows(right))
    dense = np.zeros((7, 6), dtype=int)
    dense[row, column] = value
    assert (dense == left @ right).all()


def test_alignment_equals_plain_loops(spark, monkeypatch):
    docs = made_up()
    table = spark.createDataFrame([(*d, "kept", None) for d in docs], SCHEMA)
    aligned = alignment.materialize(alignment.align_tokens(table), "test-aligned")
    expected = [(doc, *plain(text)) for doc, text in docs]
    as_text = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    found = sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) for r in aligned.collect())
    assert found == sorted((str(d), len(a), len(b), len(g), len(n), as_text(g)) for d, a, b, g, n in expected)

    counts = Counter(pair for *_, links in expected for pair in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    known = alignment.materialize(alignment.pair_counts(aligned), "test-counts")
    assert {(r.a_id, r.b_id): (r["count"], r.is_best) for r in known.collect()} == {
        pair: (n, n == best[pair[1]]) for pair, n in counts.items()
    }
    sums = sorted((sum(counts[p] == best[p[1]] for p in n), sum(counts[p] for p in n)) for *_, n in expected if n)
    for frequent in (500_000, 20):  # all pairs in the broadcast table, or most of them joined
        support = alignment.link_support(aligned, known, frequent).collect()
        assert sorted((r.n_best, r.count_sum) for r in support) == sums


def test_links_by_group_equal_all_pairs_in_groups(spark):
    docs = made_up()
    table = spark.createDataFrame([(*d, "kept", None) for d in docs], SCHEMA)
    found = alignment.align_tokens(table, by_groups=True).selectExpr("inline(arrays_zip(pairs, times))").collect()
    counts = Counter()
    for pair, times in found:
        counts[divmod(pair, alignment.PAIR_BASE)] += times
    assert counts == Counter((a, b) for _, text in docs for side in plain(text)[2] for a in side[0] for b in side[1])


def test_long_texts_are_linked_in_parts(monkeypatch):
    rng = np.random.default_rng(2)
    a_ends, b_ends = (np.unique(np.append(rng.integers(1, 5000, 1500), 5000)) for _ in range(2))
    whole = alignment.overlap_links(a_ends, b_ends)
    monkeypatch.setattr(alignment, "PRODUCT_BYTES", 64)
    parts = alignment.overlap_links(a_ends, b_ends)
    assert all((one == other).all() for one, other in zip(whole, parts))


def test_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_white_space_has_the_ids_of_shorter_runs():
    text = "word" + " " * 3_000_000 + "end"
    ids = encode(text)
    assert b"".join(map(token_bytes().__getitem__, ids)) == text.encode()
    short = encode("word" + " " * 99_000 + "end")
    assert ids[:1] + ids[-1:] == short[:1] + short[-1:]
