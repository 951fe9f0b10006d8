"""Image operators on files built by the test: decode, pair, audit and transform."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from encore.functions.png import encode_png
from encore.operators import images as img
from encore.plans.images import flip_horizontal, resize_nearest
from test_png import pattern

CATALOG_SCHEMA = (
    "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, article_type_id INT, "
    "article_type_name STRING, category_id INT"
)


def files_df(spark):
    good = {i: encode_png(pattern(i, 8, 6, [3, 1, 4][i % 3])) for i in (1, 2, 3, 4)}
    rows = [(f"images/{i}.jpg", len(b), bytearray(b)) for i, b in good.items()]
    # Made-up damaged files: an empty one, junk bytes, a cut-off PNG, and a copy of image 1.
    rows += [("images/5.jpg", 0, bytearray()), ("images/6.jpg", 4, bytearray(b"junk")),
             ("images/7.jpg", 20, bytearray(good[1][:20])), ("images/8.jpg", len(good[1]), bytearray(good[1])),
             ("images/99.jpg", len(good[2]), bytearray(good[2]))]
    return spark.createDataFrame(rows, "path STRING, length BIGINT, content BINARY").selectExpr(
        "path", "timestamp'2026-10-01 00:00:00' AS modification_time", "length", "content"
    )


def catalog_df(spark):
    rows = [("train", "catalog/train/train-000.csv", n, i, 1, "Tee", 0) for n, i in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 10, 1], 1)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_decode_and_channel_sums(spark):
    decoded = img.decode_images(files_df(spark))
    ok = {r["image_id"]: r for r in img.decoded_images(decoded).collect()}
    assert sorted(ok) == [1, 2, 3, 4, 8, 99]
    assert ok[1]["source_channels"] == 1 and ok[2]["source_channels"] == 4 and ok[3]["source_channels"] == 3
    quarantine = {r["path"]: r["reason"] for r in img.image_quarantine(decoded).collect()}
    assert quarantine == {"images/5.jpg": "empty", "images/6.jpg": "undecodable", "images/7.jpg": "undecodable"}
    sums = {r["image_id"]: r for r in img.image_channel_sums(decoded).collect()}
    grey = sums[1]
    assert grey["r_sum"] == grey["g_sum"] == grey["b_sum"] == int(pattern(1, 8, 6, 1).sum())
    rgba = pattern(2, 8, 6, 4)[..., :3].astype(np.int64)
    assert (sums[2]["r_sum"], sums[2]["g_sum"], sums[2]["b_sum"]) == tuple(rgba.sum(axis=(0, 1)))


def test_missing_usable_and_orphans(spark):
    files, rows = files_df(spark), catalog_df(spark)
    checked = img.check_images(files)
    missing = {(r["row_no"], r["reason"]) for r in img.missing_images(rows, checked).collect()}
    assert missing == {(5, "empty"), (6, "undecodable"), (7, "undecodable"), (9, "missing")}
    usable = img.usable_examples_by_label(rows, checked).first()
    assert (usable["rows"], usable["usable"], usable["lost"]) == (10, 6, 4)
    assert [r["path"] for r in img.orphan_images(files, rows).collect()] == ["images/99.jpg"]


def test_attach_images_drop_and_fail(spark):
    files, rows = files_df(spark), catalog_df(spark)
    decoded = img.decode_images(files)
    examples = img.labelled_examples(rows, decoded)
    assert sorted(r["row_no"] for r in examples.collect()) == [1, 2, 3, 4, 8, 10]
    with pytest.raises(PySparkException):
        img.labelled_examples(rows, decoded, on_missing="fail").collect()


def test_duplicate_images_are_exact(spark):
    dup = {r["path"]: (r["group_path"], r["group_size"]) for r in img.duplicate_images(files_df(spark)).collect()}
    assert dup == {
        "images/1.jpg": ("images/1.jpg", 2), "images/8.jpg": ("images/1.jpg", 2),
        "images/2.jpg": ("images/2.jpg", 2), "images/99.jpg": ("images/2.jpg", 2),
    }


def test_transform_chain(spark):
    decoded = img.decode_images(files_df(spark))
    examples = img.labelled_examples(catalog_df(spark), decoded)
    assert img.transform_images(examples) is examples
    out = img.transform_images(examples, resize_nearest(4, 3), flip_horizontal).where("row_no = 1").first()
    assert (out["height"], out["width"], out["label"]) == (4, 3, 1)
    source = np.repeat(pattern(1, 8, 6, 1), 3, axis=2)[[0, 2, 4, 6]][:, [0, 2, 4]][:, ::-1]
    assert out["rgb"] == source.tobytes()


def test_transform_keeps_float_results(spark):
    from encore.operators.images import transform_images

    # Made-up raster: one red and one grey pixel.
    images = spark.createDataFrame([(1, bytearray([255, 0, 0, 51, 51, 51]), 1, 2)], "id INT, rgb BINARY, height INT, width INT")
    row = transform_images(images, lambda a: a / 255.0, as_float=True).first()
    assert [round(x, 4) for x in row["pixels"]] == [1.0, 0.0, 0.0, 0.2, 0.2, 0.2] and row["channels"] == 3
