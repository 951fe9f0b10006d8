"""Readers of raw landed files: numbered CSV lines, catalog split files, image folders."""

import os

import numpy as np

from encore.functions.png import encode_png
from encore.sources import read_catalog_splits, read_image_folder, read_numbered_lines
from encore.sources.plays import typed_plays
from encore.streaming import plays as stream
from test_png import pattern


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_numbered_lines_keep_blank_lines_and_exact_numbers(spark, scratch):
    write(f"{scratch}/landing/dt=2026-09-01/a.csv", b"1,2,3\n\n4,5\r\n6,7,\n")
    write(f"{scratch}/landing/dt=2026-09-02/b.csv", b"8,9,1")
    write(f"{scratch}/landing/dt=2026-09-02/empty.csv", b"")
    lines = read_numbered_lines(spark, f"{scratch}/landing", root=f"{scratch}/landing")
    got = sorted((r["file_name"], r["line_no"], r["value"]) for r in lines.collect())
    assert got == [
        ("dt=2026-09-01/a.csv", 1, "1,2,3"),
        ("dt=2026-09-01/a.csv", 2, ""),
        ("dt=2026-09-01/a.csv", 3, "4,5"),
        ("dt=2026-09-01/a.csv", 4, "6,7,"),
        ("dt=2026-09-02/b.csv", 1, "8,9,1"),
    ]
    assert typed_plays(lines).count() == 4


def test_csv_landing_stream_matches_the_batch_reader(spark, scratch):
    write(f"{scratch}/landing/a.csv", b"1,2,3\n\n4,5\n")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    stream.ingest_stream(stream.landed_csv_stream(spark, f"{scratch}/landing"), out, ckpt)
    write(f"{scratch}/landing/b.csv", b"6,7,8\nbad\n")
    stream.ingest_stream(stream.landed_csv_stream(spark, f"{scratch}/landing"), out, ckpt)
    got = sorted((r["file_name"].split("/")[-1], r["line_no"], r["user_id"]) for r in stream.ingested_plays(spark, out).collect())
    assert got == [("a.csv", 1, 1), ("a.csv", 3, 4), ("b.csv", 1, 6)]


def test_catalog_split_files(spark, scratch):
    # Made-up catalog rows; one name is quoted because it holds a comma.
    write(f"{scratch}/train.csv", b'imageId,articleTypeId,articleTypeName,categoryId\n11,0,Tee,0\n12,0,"Tee, long",0\n13,1,,\n')
    write(f"{scratch}/new_test.csv", b"imageId,articleTypeId,articleTypeName,categoryId\n21,40,Vest,4\n")
    rows = read_catalog_splits(spark, {"train": f"{scratch}/train.csv", "new_test": f"{scratch}/new_test.csv"})
    got = sorted((r["split"], r["row_no"], r["image_id"], r["article_type_name"], r["category_id"]) for r in rows.collect())
    assert got == [
        ("new_test", 1, 21, "Vest", 4),
        ("train", 1, 11, "Tee", 0),
        ("train", 2, 12, "Tee, long", 0),
        ("train", 3, 13, None, None),
    ]


def test_image_folder(spark, scratch):
    write(f"{scratch}/images/7.jpg", encode_png(pattern(7)))
    write(f"{scratch}/images/8.jpg", b"")
    files = read_image_folder(spark, f"{scratch}/images", root=scratch)
    # Spark's file sources skip zero-byte files, so only the PNG is listed.
    assert [(r["path"], r["length"] > 0) for r in files.collect()] == [("images/7.jpg", True)]


def test_spark_image_source_gives_rgb(spark, scratch):
    from encore.operators.image_source import read_images

    write(f"{scratch}/imgs/3.png", encode_png(pattern(3, 5, 4, 3)))
    write(f"{scratch}/imgs/4.png", encode_png(pattern(4, 5, 4, 1)))
    # Made-up junk bytes standing in for a damaged upload.
    write(f"{scratch}/imgs/5.png", b"junk bytes")
    got = {r["image_id"]: r for r in read_images(spark, f"{scratch}/imgs").collect()}
    assert got[3]["rgb"] == pattern(3, 5, 4, 3).tobytes()
    assert got[4]["rgb"] == np.repeat(pattern(4, 5, 4, 1), 3, axis=2).tobytes()
    assert got[5]["status"] == "undecodable" and got[5]["rgb"] is None


def test_keyed_split_and_sample_rows(spark):
    from encore.operators.sampling import sample_rows, train_test_split

    df = spark.range(1000).withColumnRenamed("id", "k")
    parts = train_test_split(df, (0.5, 0.3, 0.2), keys=["k"])
    sizes = [p.count() for p in parts]
    assert sum(sizes) == 1000 and all(s > 100 for s in sizes)
    assert parts[0].join(parts[1], "k").count() == 0
    again = [p.count() for p in train_test_split(df.repartition(7), (0.5, 0.3, 0.2), keys=["k"])]
    assert again == sizes
    draws = sample_rows(df, "k", 4).orderBy("draw").collect()
    assert [d["draw"] for d in draws] == [0, 1, 2, 3]
    assert sample_rows(df.repartition(5), "k", 4).orderBy("draw").collect() == draws


def test_line_numbers_stay_exact_when_files_span_many_splits(spark, scratch):
    lines = [f"{i},{i % 7},{i % 5 + 1}" if i % 11 else "" for i in range(1, 3001)]
    write(f"{scratch}/big/a.csv", ("\n".join(lines) + "\n").encode())
    write(f"{scratch}/big/b.csv", b"1,2,3\n4,5\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, f"{scratch}/big", root=f"{scratch}/big")
        assert got.rdd.getNumPartitions() > 1
        rows = {(r["file_name"], r["line_no"]): r["value"] for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3002
    assert all(rows[("a.csv", i)] == v for i, v in enumerate(lines, start=1))
    assert rows[("b.csv", 2)] == "4,5"


def test_catalog_ingest_from_split_files(spark, scratch):
    from encore.plans.catalog import catalog_ingest_files

    header = b"imageId,articleTypeId,articleTypeName,categoryId\n"
    # Made-up split files; the second train row has a new-class label and is rejected.
    write(f"{scratch}/splits/train.csv", header + b"1,0,Tee,0\n2,45,Vest,4\n3,1,Polo,0\n")
    write(f"{scratch}/splits/new_test.csv", header + b"4,45,Vest,4\n")
    table = catalog_ingest_files(
        spark, {"train": f"{scratch}/splits/train.csv", "new_test": f"{scratch}/splits/new_test.csv"}, f"{scratch}/out"
    )
    got = sorted((r["split"], r["row_no"], r["image_id"]) for r in table.collect())
    assert got == [("new_test", 1, 4), ("train", 1, 1), ("train", 3, 3)]
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r["image_id"], r["reason"]) for r in quarantine] == [(2, "label_not_in_split")]


def test_catalog_row_numbers_stay_exact_across_splits(spark, scratch):
    header = b"imageId,articleTypeId,articleTypeName,categoryId\n"
    body = b"".join(f"{1000 + i},{i % 39},Name {i},{i % 8}\n".encode() for i in range(2000))
    write(f"{scratch}/cat/train.csv", header + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_catalog_splits(spark, {"train": f"{scratch}/cat/train.csv"})
        got = sorted((r["row_no"], r["image_id"]) for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, 1000 + i) for i in range(2000)]
