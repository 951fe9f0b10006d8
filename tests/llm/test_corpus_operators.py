"""Corpus operators against plain versions on small made-up texts, odd rows included."""

import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import forest, grades, language, licences, mixing, ngram_join, outliers, packing, passages, sequences
from encore.llm.bins import best_fit_decreasing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, size STRING, taken INT"


def made_up_texts(seed=1, count=60):
    """Random words, with near copies and a passage that every seventh text shares."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(70))
    texts = []
    for i in range(count):
        if i % 5 == 4:
            words = texts[-1].split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(word() for _ in range(rng.randint(60, 220))))
        if i % 7 == 0:
            texts[-1] += "\n" + passage + "\n" + word()
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*made_up_texts(), None, "", "   \n", "one", "One two", "a b c " * 900, "same text here", "same text here"]
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_documents_equal_all_pairs(docs, n, percent):
    rows = docs.distinct().collect()
    sets = {r.doc_id: shingles(r.text, n) for r in rows}
    smallest = {k: k for k in sets}
    pairs = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and sets[b]]
    linked = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert linked
    for _ in sets:
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = ngram_join.similar_documents(docs, n, percent).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), smallest[k]) for k in sets}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_enough_range_keys(percent):
    random = np.random.default_rng(percent)
    linked = 0
    for size in np.exp(random.uniform(1, 6.5, 2000)).astype(int):
        left = np.unique(random.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        most = len(left) * (100 - percent) // percent
        gone = int(random.integers(0, most + 1))
        new = random.integers(0, 1 << 63, most - gone, dtype=np.uint64)
        right = np.unique(np.concatenate([random.permutation(left)[gone:], new]))
        overlap, union = len(np.intersect1d(left, right)), len(np.union1d(left, right))
        if overlap == union or 100 * overlap < percent * union:
            continue
        linked += 1
        (keys, least), (others, least_of_other) = (ngram_join.range_keys(x, percent) for x in (left, right))
        shared = np.intersect1d(keys, others)
        odd = np.count_nonzero(shared % 2)
        for even_needed, odd_needed in (least, least_of_other):
            assert len(shared) - odd >= even_needed or odd >= odd_needed
    assert linked > 100


def test_copies_bring_their_range_keys_once():
    text, other = (" ".join(f"{name}{i}" for i in range(80)) for name in "ab")
    batches = [pa.record_batch({"text": [text] * 400 + [other]}), pa.record_batch({"text": [other, text]})]
    keys = lambda batches: [row for batch in ngram_join._keys(5, 80)(iter(batches)) for row in zip(*map(pa.Array.to_pylist, batch.columns))]
    assert keys(batches) == keys([pa.record_batch({"text": [text, other]})])


def test_range_keys_are_short_and_equal_ones_lose_no_link():
    batch = pa.record_batch({"text": made_up_texts()})
    assert max(max(found["key"].to_pylist()) for found in ngram_join._keys(3, 60)(iter([batch]))) < 1 << 40
    random = np.random.default_rng(3)
    for size in range(20, 400, 5):
        left = np.unique(random.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        right = np.delete(left, random.choice(size, size // 5, replace=False))
        # With 8 bits many keys of a set are equal.
        (keys, least), (others, least_of_other) = (ngram_join.short_keys(x, 80, 8) for x in (left, right))
        shared = np.intersect1d(keys, others)
        odd = np.count_nonzero(shared % 2)
        for even_needed, odd_needed in (least, least_of_other):
            assert len(shared) - odd >= even_needed or odd >= odd_needed


def test_near_copies_go_without_a_written_copy_of_the_documents(spark, monkeypatch):
    # Made-up texts: 1, 2 and 3 are alike, and 3 and 4 are there twice.
    text, other = (" ".join(f"{name}{i}" for i in range(80)) for name in "ab")
    rows = [(2, text), (1, f"{text} end"), (3, text), (3, text), (4, other), (4, other), (5, None), (5, None), (None, other), (6, "c")]
    written, write = [], ngram_join.materialize
    monkeypatch.setattr(ngram_join, "materialize", lambda df, *names: written.extend(df.dtypes) or write(df, *names))
    kept = ngram_join.without_near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, f"{text} end"), (4, other), (5, None), (5, None), (6, "c")]
    assert written and not [kind for _, kind in written if "string" in kind]


def test_large_groups_are_joined_block_by_block(docs, monkeypatch):
    whole = ngram_join.similar_documents(docs, 3, 60).collect()
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 300)
    assert sorted(ngram_join.similar_documents(docs, 3, 60).collect()) == sorted(whole)


def test_shared_passages_match_word_for_word(docs):
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    found = passages.shared_passages(docs).collect()
    for r in found:
        own = words[r.doc_id][r.start : r.start + r.n_words]
        assert len(own) == r.n_words >= 50 and r.copied_from < r.doc_id
        assert own == words[r.copied_from][r.copied_start : r.copied_start + r.n_words]
    assert {r.doc_id for r in found} >= {i for i in range(1, 60) if i % 7 == 0}


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    # Made-up deliveries: a repeated row, copies without an id, and an id with two texts of which one is a copy.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, c), (4, None), (4, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (2, c), (3, d), (4, None), (4, None)], key=str)


def test_every_repeated_run_of_words_is_reported(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    some = lambda n: [word() for _ in range(n)]
    # Made-up texts: copies of a template with edits, a common core whose surroundings only a far document shares, self-repeating text.
    template, core, before, after = some(200), some(40), some(30), some(30)
    texts = [[w if rng.random() > 1 / 30 else word() for w in template] for _ in range(60)]
    texts += [before + core + after, some(20) + core + some(20), before[-8:] + core + after[:8]]
    texts += [some(5) + ["x", "y", "z"] * 30 + core[:20], some(9) + ["y", "z", "x"] * 25 + ["y", "z"] + core[:20], ["x"] * 300, ["x"] * 70]
    seen, repeated = set(), set()
    for doc, words in enumerate(texts):
        runs = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        repeated |= {(doc, i + k) for i, run in enumerate(runs) if run in seen for k in range(50)}
        seen.update(runs)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    found = passages.shared_passages(table).collect()
    assert {(r.doc_id, r.start + k) for r in found for k in range(r.n_words)} == repeated


def test_cut_passages_stay_once(docs):
    cut = passages.without_shared_passages(docs)
    assert cut.columns == docs.columns
    assert passages.shared_passages(cut).count() == 0
    texts = {r.doc_id: r.text for r in cut.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert texts[0] == before[0] and texts[60] is None and texts[61] == ""


def test_minimisers_leave_no_run_out():
    rng = np.random.default_rng(0)
    for kinds in (1, 2, 5, 1 << 40):
        hashes = rng.integers(0, kinds, 500).astype(np.uint64)
        kept = passages.minimisers(hashes, 16)
        assert np.diff(kept).max() <= 17 and kept[0] < 16 and kept[-1] >= 484


def test_mix_meets_targets(docs):
    rows = mixing.mix_report(docs, weights=(5, 2, 1)).collect()
    assert len(rows) == docs.count()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        taken, largest = sum(r.taken for r in own), max(r.size for r in own)
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(taken - own[0].target) <= largest and all(r.taken <= 3 * r.size for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    mixed = mixing.mix_documents(docs, weights=(5, 2, 1))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_packed_pieces_rebuild_their_documents(docs):
    from tokenizers import Tokenizer
    import os

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    rows = packing.pack_documents(docs, capacity=256).collect()
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in bins.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r.length for r in rows)
    assert total == sum(len(ids[r.doc_id]) for r in docs.collect()) and len(bins) <= 1.1 * total / 256 + 1


def test_many_groups_pack_like_one(docs, monkeypatch):
    one = packing.pack_documents(docs, capacity=256).select("sequence_id").distinct().count()
    monkeypatch.setattr(packing, "GROUP_PIECES", 4)
    many = packing.pack_documents(docs, capacity=256).select("sequence_id").distinct().count()
    assert one <= many <= 1.15 * one + 1


def test_sequences_hold_every_token(docs):
    from encore.llm.tokens import token_ids

    found = {}
    for r in sequences.token_sequences(docs.distinct(), length=128).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(positions) == 128 and r.cu_seqlens[-1] == r.n_tokens
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
    for r in docs.distinct().collect():
        assert sum((v for _, v in sorted(found[r.doc_id].items())), []) == token_ids(r.text, None, 0).tolist()


def test_best_fit_takes_the_fullest_bin():
    bins, offsets = best_fit_decreasing(np.array([6, 5, 4, 5]), 10)
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [0, 0, 6, 5]


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.08 * rng.standard_normal((20, 16)), base[:5], 2 * base[5:8]])
    rows = [(i, [float(x) for x in np.float32(v)], i % 2 if i < 40 else (i - 40) % 20 % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1), (104, rows[0][1], None), (105, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    found = {r.vec_id: r for r in forest.near_vectors(table).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: l for i, _, l in rows}
    near = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93] for i in unit}
    assert sum(map(len, near.values())) > 20
    assert {i: found[i].n_links for i in unit} == {i: len(n) for i, n in near.items()}
    for i, *_ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_trees_split_and_still_find_links(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate([base, base + 0.05 * rng.standard_normal(base.shape)])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    monkeypatch.setattr(forest, "LEAF_ROWS", 50)
    monkeypatch.setattr(forest, "BLOCK_ROWS", 40)
    found = {r.vec_id: r for r in forest.near_vectors(table).collect()}
    assert np.mean([found[i + 300].component_id == found[i].component_id for i in range(300)]) >= 0.95
    assert all(r.n_links <= 2 for r in found.values())


def test_counts_equal_a_plain_count(docs):
    rows = {r.doc_id: r for r in outliers.quality_report(docs).collect()}
    for r in docs.collect():
        text, found = r.text or "", rows[r.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(words) < 400 else None
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.n_dup_lines == len(lines) - len(set(lines))
        assert again is None or found.n_repeat_words == len(again)
        assert found.base_failed == (len(words) < 10 or 100 * found.n_repeat_words > 20 * len(words))
        assert not (found.base_failed and found.kept)
    assert outliers.sound_documents(docs).count() == sum(rows[r.doc_id].kept for r in docs.collect())


def test_outliers_of_a_group_are_rejected(spark):
    texts = made_up_texts(9, 150)
    rows = [(i, t, "en", "a", "", 0) for i, t in enumerate(texts)]
    # Made up: the same words drowned in symbols.
    rows += [(1000 + i, t.replace(" ", "### "), "en", "a", "", 0) for i, t in enumerate(texts[:8])]
    kept = {r.doc_id: r.kept for r in outliers.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(kept[1000 + i] for i in range(8)) and np.mean([kept[i] for i in range(150)]) > 0.97


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    sounds = {"x": ["ka", "to", "mi", "ru"], "y": ["sch", "ein", "ung", "ber"]}
    text = lambda lang: " ".join("".join(rng.choice(sounds[lang]) for _ in range(3)) for _ in range(40))
    learn = spark.createDataFrame([(i, text("xy"[i % 2]), "xy"[i % 2]) for i in range(40)], "doc_id BIGINT, text STRING, lang STRING")
    asked = [(i, text("xy"[i % 2])) for i in range(20)] + [(20, None), (21, "12 + 3"), (22, ""), (23, "ö")]
    model = language.learn_languages(learn)
    table = spark.createDataFrame(asked, "doc_id BIGINT, text STRING")
    found = {r.doc_id: r for r in language.identify_languages(table, model, keep={"doc_id": "doc_id"}).collect()}
    assert [found[i].lang_pred for i in range(20)] == ["x", "y"] * 10
    assert [found[i].lang_pred for i in (20, 21, 22)] == ["und"] * 3 and found[23].lang_pred in "xy"
    assert all(0 <= r.score <= 1 for r in found.values())
    untaught = language.learn_languages(learn.where("lang IS NULL"))
    assert {r.lang_pred for r in language.identify_languages(table, untaught).collect()} == {"und"}


def test_code_lengths_sum_to_probabilities():
    """All continuations of a context together are at most as probable as a sure event."""
    model = language.fit_languages({"x": language.count_grams(["abab abba", "aabb"])})
    base = language.code_lengths(["ab"], model)[0, 0]
    longer = [language.code_lengths(["ab" + chr(c)], model)[0, 0] - base for c in range(32, 127) if not chr(c).isupper()]
    assert sum(2.0**-bits for bits in longer) <= 1 + 1e-6


def test_grades_order_good_and_bad(spark):
    rng = random.Random(4)
    kinds = {0: ["###", "$$$"], 1: ["rubbish"], 2: ["clear"]}
    text = lambda g: " ".join([rng.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(12)] + kinds[g])
    rows = [(i, text(i % 3), i % 3) for i in range(600)]
    table = spark.createDataFrame(rows + [(900, None, 1), (901, "", None)], "doc_id BIGINT, text STRING, grade INT")
    model = grades.learn_grades(table.where("doc_id % 2 = 0"), table.select("doc_id", "grade"))
    found = {r.doc_id: r for r in grades.grade_documents(table.drop("grade"), model, least_grade=2).collect()}
    held_out = [i for i in range(600) if i % 2]
    assert np.mean([found[i].selected == (i % 3 == 2) for i in held_out]) > 0.97
    assert found[900].expected_grade is None and not found[900].selected


def test_licences_match_entire_units_only(spark):
    rows = [
        (1, "Copyright (c) 2020 Some Body\n\nreleased under the MIT LICENCE!"),
        (2, "© 2019 me\nprose before\nLicensed under the *Apache* License, Version 2.0\nprose after"),
        (3, "It is not released under the MIT License."),
        (4, None),
        (5, ""),
    ]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = {(r.doc_id, r.licence, r.whole_text, r.n_lines) for r in licences.licence_scan(table).collect()}
    assert found == {(1, "MIT", True, 1), (2, "Apache-2.0", False, 1)}


def test_entire_licence_texts_are_found(spark):
    texts = {name: text for text, name in licences.known_licences().items() if len(text) > 500}
    assert set(texts) >= {
        "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0",
        "CC0-1.0", "CC-BY-SA-4.0",
    }
    # The copyright lines are made up.
    rows = [(name, f"Copyright (c) 2021 Some Body\nAll rights reserved.\n\n{text}") for name, text in texts.items()]
    rows += [(f"part of {name}", text[: len(text) // 2]) for name, text in texts.items()]
    found = licences.licence_scan(spark.createDataFrame(rows, "doc_id STRING, text STRING")).collect()
    assert sorted((r.doc_id, r.licence, r.whole_text) for r in found) == sorted((name, name, True) for name in texts)


def test_empty_tables_give_no_rows(spark, empty):
    assert ngram_join.similar_documents(empty).count() == 0
    assert passages.shared_passages(empty).count() == 0
    assert passages.without_shared_passages(empty).count() == 0
    assert mixing.mix_report(empty).count() == 0
    assert mixing.mix_documents(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert sequences.token_sequences(empty).count() == 0
    assert outliers.quality_report(empty).count() == 0
    assert licences.licence_scan(empty).count() == 0
    assert language.identify_languages(empty, language.learn_languages(empty)).count() == 0
    model = grades.learn_grades(empty, empty.withColumn("grade", F.lit(1)))
    assert grades.grade_documents(empty, model, 1).count() == 0
    vectors = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    assert forest.near_vectors(vectors).count() == 0


def test_passage_cuts_keep_to_their_own_text_where_ids_repeat(spark):
    random.seed(8)
    words = lambda count: " ".join(str(random.random()) for _ in range(count))
    shared, own = words(80), words(80)
    rows = [(1, shared), (2, shared), (2, own), (3, f"{words(5)} {own} {words(5)}")]
    kept = passages.without_shared_passages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id, len(r.text.split())) for r in kept) == [(1, 80), (2, 80), (3, 10)]


def test_near_copies_leave_all_columns_unchanged(spark):
    rows = [(700, "a b c d e f g", 5), (701, "a b c d e f g", 6), (701, "quite another text", 7), (None, None, 8)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "row_id BIGINT, text STRING, doc_id INT"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], rows[3]]))


def test_texts_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    """A quoted passage ties many texts together, but only real copies are paired."""
    quoted = " ".join(f"quoted{i}" for i in range(50))
    rows = [(i, quoted + " " + " ".join(f"own{i}x{j}" for j in range(50))) for i in range(60)]
    rows.append((60, rows[0][1] + " more"))
    counts, write = {}, ngram_join.materialize

    def counted(df, name):
        written = write(df, name)
        counts[name] = written.count()
        return written

    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 1000)
    monkeypatch.setattr(ngram_join, "materialize", counted)
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 5, 80)
    assert {r["doc_id"]: r["component_id"] for r in found.where("n_links > 0").collect()} == {0: 0, 60: 0}
    assert counts["gram-tasks"] == 2
