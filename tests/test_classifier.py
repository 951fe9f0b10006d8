"""The photo classifier on made-up photos of four plain quarters."""

import numpy as np

from encore.functions.png import encode_png
from encore.plans import matching
from test_matching import tables


def quarters(rng, colours, noise=10):
    height, width = int(rng.integers(9, 20)), int(rng.integers(9, 20))
    below, right = np.arange(height) >= height // 2, np.arange(width) >= width // 2
    plain = colours[below[:, None] * 2 + right[None, :]]
    return encode_png(np.clip(plain + rng.integers(-noise, noise + 1, plain.shape), 0, 255).astype(np.uint8))


def test_learns_classes_that_differ_in_one_quarter(spark, tmp_path, scratch):
    rng = np.random.default_rng(3)
    kinds = []
    for label in range(25):  # steps of 60 in two samples; all other samples are equal
        colours = np.full((4, 3), 100)
        colours[0, 0], colours[3, 1] = 60 * (label % 5), 60 * (label // 5)
        kinds.append(colours)
    rows, files = [], {}
    for split, each in (("train", 20), ("main_test", 6)):
        for label, colours in enumerate(kinds):
            for _ in range(each if label else 3 * each):
                files[len(files)] = quarters(rng, colours)
                rows.append((split, len(files) - 1, label))
    rows += [("main_test", 0, 7), ("main_test", 0, None), ("main_test", 99_999, 1), ("new_test", 1, 60), ("train", 2, None)]
    found = matching.article_type_classifier(spark, tables(spark, str(tmp_path), rows, files), scratch).collect()
    assert len(found) == sum(split == "main_test" for split, _, _ in rows) - 1  # one has no photo
    known = [r for r in found if r.image_id]
    assert sum(r.predicted == r.label for r in known) >= 0.99 * len(known)
    assert len({(r.predicted, r.probability) for r in found if r.image_id == 0}) == 1
    assert all(0 <= r.probability <= 1 for r in found)
    accuracy = {r.label: r for r in spark.read.parquet(f"{scratch}/accuracy").collect()}
    assert accuracy[7].rows == 7 and accuracy[None].rows == len(known) + 1
    assert spark.read.parquet(f"{scratch}/model").count() == 25


def test_without_train_examples(spark, tmp_path, scratch):
    files = {1: quarters(np.random.default_rng(1), np.full((4, 3), 50))}
    folder = tables(spark, str(tmp_path), [("main_test", 1, 3)], files)
    (row,) = matching.article_type_classifier(spark, folder, scratch).collect()
    assert (row.label, row.predicted, row.probability) == (3, None, None)
