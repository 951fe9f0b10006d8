"""Benchmark passages in documents, against a plain search of every window."""

import random
import re

from encore.llm.benchmarks import benchmark_hits, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = "item_id BIGINT, text STRING, items STRING"
DOCS = "doc_id BIGINT, text STRING, row STRING, start INT"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_hits(text, items, n=10):
    """(hit word positions, ids) by comparing every window with every item."""
    found, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for start in range(max(1, len(item) - n + 1) if item else 0):
            window = item[start : start + n]
            for i in range(len(found) - len(window) + 1):
                if found[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    ids.add(item_id)
    return hit, sorted(ids - {None})


def made_up():
    random.seed(3)
    text = lambda size: " ".join(random.choice("one two three Éa ñu x7 DOG".split()) for _ in range(size))
    items = [(i, text(random.choice([3, 12, 25]))) for i in range(8)]
    items += [(3, text(15)), (None, text(11)), (90, None), (91, "..."), (92, ""), items[0]]
    docs = [(i, text(random.randrange(40))) for i in range(30)]
    docs += [(100 + i, f"{text(5)}, {(items[i % 10][1] or '').upper()}! - {text(4)}") for i in range(20)]
    docs += [docs[31], (31, "quite another text"), (None, items[1][1]), (None, None), (200, ""), (201, " . "), (202, text(3000))]
    return docs, items


def rows(spark, values, schema):
    return spark.createDataFrame([(*v, *["kept"] * (len(schema.split(",")) - 3), None) for v in values], schema)


def test_hits_equal_a_plain_search_in_one_pass_or_several(spark):
    docs, items = made_up()
    tables = rows(spark, docs, DOCS), spark.createDataFrame([(*v, "kept") for v in items], ITEMS)
    expected = sorted(
        (str(doc), len(words(text)), len(plain_hits(text, items)[0]), plain_hits(text, items)[1]) for doc, text in docs
    )
    for table_windows in (1_000_000, 20):
        found = benchmark_hits(*tables, table_windows=table_windows).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found) == expected
        assert all(r.n_hit == sum(run.end - run.start for run in r.runs) for r in found)


def test_only_hit_words_or_documents_are_removed(spark):
    docs, items = made_up()
    tables = rows(spark, docs, DOCS), spark.createDataFrame([(*v, "kept") for v in items], ITEMS)
    left = []
    for doc, text in docs:
        hit, found = plain_hits(text, items)[0], words(text)
        if not hit or len(hit) < len(found):
            left.append((str(doc), [w for i, w in enumerate(found) if i not in hit]))
    cut = without_benchmark(*tables)
    assert cut.columns == ["doc_id", "text", "row", "start"]
    assert sorted((str(r.doc_id), words(r.text)) for r in cut.collect()) == sorted(left)
    clean = sorted((str(doc), str(text)) for doc, text in docs if not plain_hits(text, items)[0])
    whole = without_benchmark(*tables, whole_documents=True).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in whole) == clean


def test_empty_tables(spark):
    docs, items = made_up()
    some, none = rows(spark, docs, DOCS), spark.createDataFrame([], ITEMS)
    assert benchmark_hits(some, none).where("n_hit = 0").count() == len(docs)
    assert benchmark_hits(some.limit(0), spark.createDataFrame([(1, "a b", "")], ITEMS)).count() == 0
    assert without_benchmark(some, none).count() == len(docs)
