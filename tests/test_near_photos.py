"""Near copies of photos against all pairs, and the train split cleaned of them."""

import numpy as np
from test_matching import tables

from encore.functions.png import encode_png
from encore.operators.near_photos import near_copies
from encore.plans import matching


def made_up_photos(seed=5, count=90):
    """Noise around few pictures, some with exactly three levels of difference on average, some equal, some tiny."""
    rng = np.random.default_rng(seed)
    pictures = [rng.integers(0, 256, size).astype(np.int64) for size in [(6, 4, 3), (4, 6, 3), (1, 1, 3), (6, 4, 3)]]
    photos = {}
    for i in range(count):
        picture = pictures[i % 4]
        change = [0, 3 * rng.choice([-1, 1], picture.shape), rng.integers(-7, 8, picture.shape), rng.integers(-5, 6)][i % 7 % 4]
        photos[i] = np.clip(picture + change, 0, 255).astype(np.uint8)
    return photos


def difference(a, b):
    return np.abs(a.astype(int) - b.astype(int)).mean() if a.shape == b.shape else 999


def test_near_copies_equal_all_pairs(spark):
    photos = made_up_photos()
    rows = [(i, *p.shape[:2], bytearray(p.tobytes())) for i, p in photos.items()]
    table = spark.createDataFrame(rows, "image_id BIGINT, height INT, width INT, rgb BINARY")
    found = {r.image_id: r.match_id for r in near_copies(table.where("image_id < 50"), table.where("image_id >= 50")).collect()}
    matches = {i: [j for j in range(50, 90) if difference(photos[i], photos[j]) <= 3] for i in range(50)}
    assert found == {i: min(near) for i, near in matches.items() if near}
    assert 0 < len(found) < 50
    assert near_copies(table.limit(0), table).count() == near_copies(table, table.limit(0)).count() == 0


def test_train_split_keeps_only_photos_of_its_own(spark, scratch):
    plain = lambda level: encode_png(np.full((4, 3, 3), level, dtype=np.uint8))
    # 1 is listed in a test split too; 2 is a near copy of 10; 3 is like 2 only; 4 is missing, 5 broken like 11.
    images = {1: plain(0), 2: plain(103), 3: plain(106), 5: b"junk", 10: plain(100), 11: b"junk"}
    rows = [("train", i, 1) for i in (1, 2, 2, 3, 3, 4, 5)] + [("new_test", 1, 40), ("main_support", 10, 2), ("main_test", 11, 3)]
    folder = tables(spark, f"{scratch}/shop", rows, images)
    kept = matching.train_without_leaks(spark, folder, f"{scratch}/out").collect()
    assert sorted(r.image_id for r in kept) == [3, 3, 4, 5] and {r.split for r in kept} == {"train"}
    removed = spark.read.parquet(f"{scratch}/out/removed").collect()
    assert sorted((r.image_id, r.reason, r.match_id) for r in removed) == [(1, "same_image", 1)] + [(2, "near_copy", 10)] * 2
