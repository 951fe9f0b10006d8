"""Tasks that hold a bounded number of images or lines, however many a scan gives them."""

from pathlib import Path

import numpy as np
import pyarrow as pa

from encore.functions.png import encode_png
from encore.operators import features, quality
from encore.operators import images as img
from encore.plans.deliveries import merge_by_arrival
from encore.plans.quality import ingest_play_lines
from encore.streaming.images import image_file_stream, ingest_image_stream, ingested_images

PIXELS = np.arange(12, dtype=np.uint8).reshape(2, 2, 3)


def test_few_images_are_decoded_at_a_time():
    files = pa.record_batch({"image_id": list(range(300)), "content": [encode_png(PIXELS)] * 300})
    decoded = list(img._decoded(iter([files])))
    assert [len(batch) for batch in decoded] == [128, 128, 44]
    whole = pa.Table.from_batches(decoded).combine_chunks().to_batches()
    totals = list(features._channel_totals(iter(whole)))
    assert [len(batch) for batch in totals] == [128, 128, 44]
    assert totals[2].to_pylist()[-1] | {"image_id": 0} == totals[0].to_pylist()[0]


def test_small_folders_get_one_file_from_many_tasks(spark, tmp_path):
    lines = spark.range(0, 400, 1, 8).selectExpr(
        "concat('plays/dt=2026-09-0', 1 + id % 2, '/a.csv') AS file_name", "id AS line_no", "concat(id, ',1,5') AS value",
        "timestamp'2026-09-03 00:00:00' AS landed_at",
    )
    ingest_play_lines(lines, f"{tmp_path}/ingest")
    merge_by_arrival(lines, f"{tmp_path}/table", f"{tmp_path}/staged")
    files = lambda folder: len(list(Path(tmp_path, folder).rglob("part-*.parquet")))
    assert (files("ingest"), files("table/plays"), files("staged")) == (2, 2, 1)


def test_repeated_lines_are_dealt_out_before_they_are_counted(spark):
    lines = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x")], "file_name STRING, line_no BIGINT, value STRING")
    found = quality.duplicate_lines_in_file(lines)
    assert [tuple(row) for row in found.collect()] == [("a", "x", 2, 1)]
    assert "REBALANCE" in found._jdf.queryExecution().executedPlan().toString()


def test_packed_images_are_streamed_once(spark, tmp_path):
    for wave in (range(0, 3), range(3, 5)):
        rows = [(f"images/{i}.jpg", bytearray(encode_png(PIXELS + i))) for i in wave]
        files = spark.createDataFrame(rows, "path STRING, content BINARY")
        files = files.selectExpr("path", "timestamp'2026-10-01 00:00:00' AS modification_time", "length(content) * 1L AS length", "content")
        files.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = image_file_stream(spark, f"{tmp_path}/landing", 1, packed=True)
        ingest_image_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    found = ingested_images(spark, f"{tmp_path}/out").select("image_id", "rgb").collect()
    assert sorted((row.image_id, bytes(row.rgb)) for row in found) == [(i, (PIXELS + i).tobytes()) for i in range(5)]
