"""Photo folders with JPEG and interlaced PNG files, encoded by the JVM's codecs for the test."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from encore.functions.png import decode_png, encode_png, inspect_png
from encore.plans import images
from test_matching import tables
from test_png import pattern


def encoded(spark, pixels, kind, modern=False):
    """A raster as a JPEG or PNG; ``modern`` makes it progressive or interlaced."""
    java = spark._jvm
    grey = pixels.shape[2] == 1
    kinds = java.java.awt.image.BufferedImage
    raster = kinds(pixels.shape[1], pixels.shape[0], kinds.TYPE_BYTE_GRAY if grey else kinds.TYPE_INT_RGB)
    for y, row in enumerate(pixels.tolist()):
        for x, value in enumerate(row):
            if grey:
                raster.getRaster().setSample(x, y, 0, value[0])
            else:
                raster.setRGB(x, y, (value[0] << 16) | (value[1] << 8) | value[2])
    writer = java.javax.imageio.ImageIO.getImageWritersByFormatName(kind).next()
    settings = writer.getDefaultWriteParam()
    if modern:
        settings.setProgressiveMode(java.javax.imageio.ImageWriteParam.MODE_DEFAULT)
    out = java.java.io.ByteArrayOutputStream()
    stream = java.javax.imageio.ImageIO.createImageOutputStream(out)
    writer.setOutput(stream)
    writer.write(None, java.javax.imageio.IIOImage(raster, None, None), settings)
    stream.close()
    return bytes(out.toByteArray())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    smooth = np.add.outer(np.arange(12) * 5, np.arange(16) * 7)[..., None] + np.array([3, 40, 60])
    smooth = smooth.astype(np.uint8)
    photos = {
        1: ("jpeg", encoded(spark, smooth, "jpg"), smooth),
        2: ("jpeg", encoded(spark, smooth, "jpg", modern=True), smooth),
        3: ("jpeg", encoded(spark, smooth[..., :1], "jpg"), np.repeat(smooth[..., :1], 3, axis=2)),
        4: ("png", encoded(spark, smooth, "png", modern=True), smooth),
        5: ("png", encode_png(pattern(5, 8, 6, 4)), pattern(5, 8, 6, 4)[..., :3]),
    }
    assert photos[4][1][28] == 1
    broken = {11: photos[1][1][:-40], 12: photos[2][1][:300], 13: photos[4][1][:-20], 14: b"", 15: b"junk", 16: photos[5][1][:50]}
    files = {i: data for i, (_, data, _) in photos.items()} | broken
    rows = [("train", i, 3) for i in [*photos, *broken, 99, 1]]
    return tables(spark, str(tmp_path_factory.mktemp("photos")), rows, files), rows, photos


def test_every_row_is_an_example_or_reported(spark, folder, scratch):
    path, rows, photos = folder
    found = {r.row_no: r for r in images.photo_folder_examples(spark, path, scratch).collect()}
    assert sorted(found) == [n for n, (_, i, _) in enumerate(rows) if i in photos]
    for row in found.values():
        kind, _, pixels = photos[row.image_id]
        assert (row.format, row.height, row.width, row.label) == (kind, *pixels.shape[:2], 3)
        samples = np.frombuffer(row.rgb, dtype=np.uint8).reshape(pixels.shape)
        if kind == "png":
            assert (samples == pixels).all()
        assert np.allclose(samples.mean(axis=(0, 1)), pixels.mean(axis=(0, 1)), atol=2)
    missing = {r.image_id: r.reason for r in spark.read.parquet(f"{scratch}/missing").collect()}
    assert missing == dict.fromkeys((11, 12, 13, 15, 16), "undecodable") | {14: "empty", 99: "missing"}


def test_every_image_job_reads_them(spark, folder, scratch):
    path, rows, photos = folder
    table = {r.image_id: r for r in images.image_ingest(spark, path, scratch).collect()}
    assert {i: (r.height, r.width) for i, r in table.items()} == {i: p.shape[:2] for i, (_, _, p) in photos.items()}
    assert table[3].source_channels == 1 and table[4].rgb == photos[4][2].tobytes()
    quarantine = {r.image_id: r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert quarantine == dict.fromkeys((11, 12, 13, 15, 16), "undecodable") | {14: "empty"}
    counts = images.image_format_counts(spark, path).collect()
    sizes = sum(r.length for r in images.image_files(spark, path).collect())
    assert (sum(r.files for r in counts if r.status == "ok"), sum(r.bytes for r in counts)) == (len(photos), sizes)
    missing = {r.image_id: r.reason for r in images.missing_images(spark, path).collect()}
    assert missing == quarantine | {99: "missing"}
    assert images.catalog_labelled_examples(spark, path, f"{scratch}/examples").count() == len(photos) + 1


def test_strict_mode_fails(spark, folder, scratch):
    with pytest.raises(PySparkException):
        images.photo_folder_examples(spark, folder[0], scratch, strict=True)


def test_checking_and_decoding_agree_on_palettes():
    import struct
    import zlib

    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0)) + chunk(b"PLTE", b"abc")
    for index, status in ((0, "ok"), (1, "undecodable")):
        data = b"\x89PNG\r\n\x1a\n" + header + chunk(b"IDAT", zlib.compress(bytes([0, index]))) + chunk(b"IEND", b"")
        assert inspect_png(data)[0] == status
    with pytest.raises(ValueError):
        decode_png(data)
