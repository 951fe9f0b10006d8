"""Look-alike search, support-set classification and standardised pixels, against plain versions."""

import math
import random

import numpy as np
import pytest

from encore.functions.png import encode_png
from encore.operators import features
from encore.operators.nearest import nearest_points
from encore.plans import matching

SPLITS = ["train", "main_test", "main_support", "new_test", "new_support"]
CATALOG_SCHEMA = (
    "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, article_type_id INT, "
    "article_type_name STRING, category_id INT"
)


def tables(spark, folder, rows, images):
    """A tables folder with these catalog rows (split, image id, label) and images; rasters are made up."""
    catalog = [(split, f"{split}.csv", n, image, label, None, None) for n, (split, image, label) in enumerate(rows)]
    files = [(f"images/{i}.jpg", len(data), bytearray(data)) for i, data in images.items()]
    spark.createDataFrame(catalog, CATALOG_SCHEMA).write.parquet(f"{folder}/catalog_rows.parquet")
    table = spark.createDataFrame(files, "path STRING, length BIGINT, content BINARY")
    table.selectExpr("path", "timestamp'2026-10-01 00:00:00' AS modification_time", "length", "content").write.parquet(
        f"{folder}/image_files.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made-up photos of one shop: plain and mixed colours, grey and transparent, some broken or missing."""
    rng, random_rows = np.random.default_rng(1), random.Random(2)
    pixels = {}
    for i in range(40):
        size, base = (int(rng.integers(1, 6)), 3), rng.integers(0, 256, (1, 1, [1, 3, 4][i % 3]))
        noise = rng.integers(-9, 10, (*size, base.shape[2])) if i % 4 else 0
        pixels[i] = np.clip(np.broadcast_to(base, (*size, base.shape[2])) + noise, 0, 255).astype(np.uint8)
    pixels[7] = pixels[3]
    images = {i: encode_png(p) for i, p in pixels.items()} | {90: b"", 91: b"junk", 92: encode_png(pixels[1])[:30]}
    rgb = {i: np.repeat(p, 3, axis=2) if p.shape[2] == 1 else p[..., :3] for i, p in pixels.items()}
    rows = []
    for image in [*range(38), 90, 91, 92, 93, 3, 7, 12]:
        split = random_rows.choice(SPLITS)
        rows.append((split, image, random_rows.randrange(4) + 39 * split.startswith("new")))
    rows += [("main_support", 3, 1), ("main_test", 3, 1), ("train", 5, 2), ("train", 5, 2)]
    return tables(spark, str(tmp_path_factory.mktemp("shop")), rows, images), rows, rgb


def test_nearest_points_equal_all_pairs(spark):
    random.seed(6)
    spot = lambda spread: tuple(min(255.0, max(0.0, float(round(random.gauss(100, spread))))) for _ in range(3))
    candidates = [(i, *spot(random.choice([0.5, 3, 80]))) for i in range(400)] + [(900, None, 1.0, 1.0)]
    queries = [(i, *spot(60)) for i in range(60)] + [(70, 0.0, 0.0, 0.0), (71, 255.0, 255.0, 255.0), (72, None, 0.0, 0.0)]
    frame = lambda rows: spark.createDataFrame(rows, "id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE")
    for some in (candidates, candidates[:3], []):
        found = nearest_points(frame(queries), frame(some), ["x", "y", "z"]).collect()
        expected = []
        for i, *place in queries[:-1]:
            near = sorted((math.dist(place, other), j) for j, *other in some if None not in other)[:5]
            expected += [(i, rank, j, pytest.approx(d)) for rank, (d, j) in enumerate(near, 1)]
        assert sorted((r.id, r.rank, r.match_id, r.distance) for r in found) == sorted(expected, key=lambda e: e[:2])


def test_image_search_finds_every_look_alike(spark, shop):
    folder, rows, rgb = shop
    colour = {i: p.reshape(-1, 3).mean(axis=0) for i, p in rgb.items()}
    listed = lambda kind: {image for split, image, _ in rows if split.endswith(kind) and image in rgb}
    expected = {}
    for query in listed("test"):
        near = sorted((round(float(np.linalg.norm(colour[query] - colour[c])), 9), c) for c in listed("support"))[:5]
        expected |= {(query, rank): c for rank, (_, c) in enumerate(near, 1)}
    found = matching.catalog_image_search(spark, folder).collect()
    assert {(r.image_id, r["rank"]): r.match_id for r in found} == expected and len(found) == len(expected)


def test_support_set_classification(spark, shop, scratch):
    folder, rows, rgb = shop
    colour = {i: p.reshape(-1, 3).mean(axis=0) for i, p in rgb.items()}
    expected, correct = {}, {}
    for name, (tests, supports) in matching.SCENARIOS.items():
        classes = {}
        for split, image, label in rows:
            if split in supports and image in rgb:
                classes.setdefault(label, []).append(colour[image])
        for n, (split, image, label) in enumerate(rows):
            if split in tests and image in rgb:
                near = {c: np.linalg.norm(colour[image] - np.mean(members, axis=0)) for c, members in classes.items()}
                expected[name, n] = min(c for c, d in near.items() if d <= min(near.values()) + 1e-9)
                correct.setdefault(name, []).append(expected[name, n] == label)
    found = matching.support_set_classification(spark, folder, scratch).collect()
    assert {(r.scenario, r.row_no): r.predicted for r in found} == expected and len(found) == len(expected)
    shares = {r.scenario: r.correct_share for r in spark.read.parquet(f"{scratch}/accuracy").collect()}
    assert shares == {name: pytest.approx(np.mean(hits)) for name, hits in correct.items()}


def test_ties_go_to_the_smaller_class_and_no_support_gives_null(spark):
    schema = "scenario STRING, label INT, red DOUBLE, green DOUBLE, blue DOUBLE"
    support = spark.createDataFrame([("a", 5, 1.0, 0.0, 0.0), ("a", 2, 0.0, 1.0 + 1e-11, 0.0)], schema)
    tests = spark.createDataFrame([("a", 9, 0.0, 0.0, 0.0), ("b", 9, 0.0, 0.0, 0.0)], schema)
    found = {r.scenario: r for r in features.nearest_class(tests, features.class_averages(support)).collect()}
    assert found["a"].predicted == 2 and found["b"].predicted is None and found["b"].distance is None


def test_standardised_train_pixels_have_mean_0_and_deviation_1(spark, shop, scratch):
    folder, rows, rgb = shop
    found = {r.row_no: r for r in matching.standardised_examples(spark, folder, scratch).collect()}
    assert sorted(found) == [n for n, (_, image, _) in enumerate(rows) if image in rgb]
    train = np.concatenate([rgb[image].reshape(-1, 3) for split, image, _ in rows if split == "train" and image in rgb]) / 255
    for n, row in found.items():
        plain = (rgb[rows[n][1]].reshape(-1, 3) / 255 - train.mean(axis=0)) / train.std(axis=0)
        assert np.allclose(row.pixels, plain.ravel(), atol=1e-6)
        assert (row.height, row.width, row.label) == (*rgb[row.image_id].shape[:2], rows[n][2])
    pixels = np.concatenate([np.array(r.pixels).reshape(-1, 3) for r in found.values() if r.split == "train"])
    assert np.allclose(pixels.mean(axis=0), 0, atol=1e-5) and np.allclose(pixels.std(axis=0), 1, atol=1e-5)
    stored = spark.read.parquet(f"{scratch}/channel_statistics").count()
    assert stored == 3


def test_empty_tables(spark, scratch):
    folder = f"{scratch}/none"
    spark.createDataFrame([], CATALOG_SCHEMA).write.parquet(f"{folder}/catalog_rows.parquet")
    spark.createDataFrame([], "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY").write.parquet(
        f"{folder}/image_files.parquet"
    )
    for job in (matching.catalog_image_search, matching.support_set_classification, matching.standardised_examples):
        assert job(spark, folder).count() == 0
