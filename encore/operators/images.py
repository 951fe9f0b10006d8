"""Image operators: decode, pair with catalog rows, fingerprint and audit.

Decoding is the one step Spark has no built-in for when the bytes sit in a
column, so it runs on Arrow batches in Python (``encore.functions.png``).
Everything around it - keying files by id, joining to catalog rows,
counting and grouping - is plain DataFrame work.  Files are decoded once per
file, before any join, so an image listed by several catalog rows is not
decoded again; the decoded side is never broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from encore.functions.png import PngError, decode_png, inspect_png
from encore.plans.common import materialize
from encore.sources.images import image_id_of, image_path_for

#: Images that a task has decoded in memory at the same time.
IMAGE_ROWS = 128

DECODED_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("source_channels", T.IntegerType()),
        T.StructField("rgb", T.BinaryType()),
    ]
)
CHECKED_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("source_channels", T.IntegerType()),
    ]
)
SUMS_TYPE = T.StructType(
    [
        T.StructField("r_sum", T.LongType()),
        T.StructField("g_sum", T.LongType()),
        T.StructField("b_sum", T.LongType()),
    ]
)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches in pieces of IMAGE_ROWS, so that few rasters are in memory at a time."""
    for batch in batches:
        for begin in range(0, len(batch), IMAGE_ROWS):
            yield batch.slice(begin, IMAGE_ROWS)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's decoded fields in place of its bytes, or status 'empty' / 'undecodable'."""
    names = [f.name for f in DECODED_TYPE.fields]
    types = [to_arrow_type(f.dataType) for f in DECODED_TYPE.fields]
    for batch in in_slices(batches):
        rows = []
        for data in batch["content"]:
            try:
                rows.append(("ok", None, *decode_png(data.as_py())))
            except PngError as err:
                rows.append((err.reason, err.detail, None, None, None, None))
        kept = [name for name in batch.schema.names if name != "content"]
        fields = [pa.array(values, type=kind) for values, kind in zip(zip(*rows), types)]
        yield pa.record_batch([*[batch[name] for name in kept], *fields], names=[*kept, *names])


@F.pandas_udf(CHECKED_TYPE)
def check_png_udf(content: pd.Series) -> pd.DataFrame:
    """Status, size and channels of each file, without building its raster."""
    rows = [inspect_png(data) for data in content]
    frame = pd.DataFrame(rows, columns=["status", "height", "width", "source_channels"])
    for key in ("height", "width", "source_channels"):
        frame[key] = frame[key].astype("Int32")
    return frame


@F.pandas_udf(SUMS_TYPE)
def rgb_channel_sums_udf(rgb: pd.Series) -> pd.DataFrame:
    """Sum of the R, G and B samples of each raster."""
    sums = [
        np.frombuffer(b, dtype=np.uint8).reshape(-1, 3).sum(axis=0, dtype=np.int64)
        if b is not None
        else np.array([None, None, None], dtype=object)
        for b in rgb
    ]
    frame = pd.DataFrame(sums, columns=["r_sum", "g_sum", "b_sum"])
    return frame.astype("Int64")


def decode_images(files: DataFrame) -> DataFrame:
    """Adds image_id and the decoded fields (status, detail, height, width, source_channels, rgb)."""
    kept = files.select(*[c for c in files.columns if c != "content"], image_id_of("path").alias("image_id"), "content")
    return kept.mapInArrow(_decoded, T.StructType([*kept.schema.fields[:-1], *DECODED_TYPE.fields]))


def check_images(files: DataFrame) -> DataFrame:
    """Adds image_id, status, height, width and source_channels; drops the bytes."""
    checked = files.withColumn("image_id", image_id_of("path")).withColumn(
        "d", check_png_udf(F.col("content"))
    )
    return checked.select(
        *[c for c in files.columns if c != "content"],
        "image_id",
        *[F.col(f"d.{f.name}").alias(f.name) for f in CHECKED_TYPE.fields],
    )


def decoded_images(decoded: DataFrame) -> DataFrame:
    """The decoded image table: one row per decodable file."""
    return decoded.where(F.col("status") == "ok").select(
        "image_id", "height", "width", "source_channels", "rgb"
    )


def image_quarantine(decoded: DataFrame) -> DataFrame:
    """Files that cannot be decoded, with path and reason."""
    return decoded.where(F.col("status") != "ok").select(
        "path", "image_id", F.col("status").alias("reason"), "detail"
    )


def image_channel_sums(decoded: DataFrame) -> DataFrame:
    """Per decodable image: size, source channels and the sum of each RGB channel."""
    ok = decoded_images(decoded).withColumn("s", rgb_channel_sums_udf(F.col("rgb")))
    return ok.select(
        "image_id", "height", "width", "source_channels", "s.r_sum", "s.g_sum", "s.b_sum"
    )


def image_format_counts(checked: DataFrame) -> DataFrame:
    """Files and bytes per (status, source channels, height, width)."""
    ok = F.col("status") == "ok"
    return checked.groupBy(
        "status",
        F.when(ok, F.col("source_channels")).alias("source_channels"),
        F.when(ok, F.col("height")).alias("height"),
        F.when(ok, F.col("width")).alias("width"),
    ).agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))


def duplicate_images(files: DataFrame) -> DataFrame:
    """Non-empty files whose bytes equal another file's, with their group.

    Files are first grouped by (length, SHA-256); only members of groups with
    two or more files - a small share - are then grouped again on the exact
    bytes.  Each step is written before the next join, so that a content with
    very many copies can be split over several tasks.
    """
    nonempty = files.where(F.col("length") > 0).withColumn("digest", F.sha2(F.col("content"), 256))
    by_digest = nonempty.groupBy("length", "digest").agg(F.count(F.lit(1)).alias("n"))
    candidates = materialize(by_digest.where(F.col("n") >= 2).select("length", "digest"), "repeated-digests")
    members = nonempty.join(candidates, ["length", "digest"], "left_semi").select("path", "length", "digest", "content")
    members = materialize(members, "repeated-images")
    groups = members.groupBy("length", "digest", "content").agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return members.join(materialize(groups, "image-groups"), ["length", "digest", "content"]).select(
        "path", "group_path", "group_size", "length"
    )


def orphan_images(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files whose image id no catalog row refers to."""
    ids = rows.select("image_id").distinct()
    keyed = files.select("path", image_id_of("path").alias("image_id"), "length", "modification_time")
    return keyed.join(ids, "image_id", "left_anti").select("path", "image_id", "length", "modification_time")


def catalog_image_status(rows: DataFrame, checked: DataFrame, img_dir: str = "images") -> DataFrame:
    """Catalog rows with ``reason`` NULL when their image decodes, else missing/empty/undecodable."""
    status = checked.select(F.col("path").alias("image_path"), F.col("status"))
    joined = rows.withColumn("image_path", image_path_for("image_id", img_dir)).join(
        status, "image_path", "left"
    )
    reason = F.when(F.col("status").isNull(), "missing").when(F.col("status") != "ok", F.col("status"))
    return joined.withColumn("reason", reason).drop("status")


def missing_images(rows: DataFrame, checked: DataFrame, img_dir: str = "images") -> DataFrame:
    """Catalog rows whose image file is missing, empty or undecodable."""
    return catalog_image_status(rows, checked, img_dir).where(F.col("reason").isNotNull()).select(
        "split", "file_name", "row_no", "image_id", "reason"
    )


def usable_examples_by_label(rows: DataFrame, checked: DataFrame, img_dir: str = "images") -> DataFrame:
    """Per split and label: catalog rows, rows with a usable image, and rows lost."""
    status = catalog_image_status(rows, checked, img_dir)
    return status.groupBy("split", F.col("article_type_id").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("reason").isNull(), 1)).alias("usable")
    ).withColumn("lost", F.col("rows") - F.col("usable"))


def attach_images(
    rows: DataFrame, decoded: DataFrame, on_missing: str = "drop", img_dir: str = "images"
) -> DataFrame:
    """Pair catalog rows with their decoded image (the file '<img_dir>/<image_id>.jpg').

    ``on_missing="drop"`` leaves out rows whose image is missing or
    undecodable (see :func:`missing_images`); ``"fail"`` raises on the first.
    """
    if on_missing not in ("drop", "fail"):
        raise ValueError("on_missing must be 'drop' or 'fail'")
    images = decoded.select(
        F.col("path").alias("image_path"), "status", "height", "width", "source_channels", "rgb",
        *[c for c in ("format",) if c in decoded.columns],
    )
    keyed = rows.withColumn("image_path", image_path_for("image_id", img_dir))
    if on_missing == "drop":
        return keyed.join(images.where(F.col("status") == "ok"), "image_path").drop("status")
    joined = keyed.join(images, "image_path", "left")
    bad = F.col("status").isNull() | (F.col("status") != "ok")
    message = F.concat(F.lit("no usable image for catalog row: "), F.col("image_path"))
    return joined.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True))).drop("status")


def labelled_examples(
    rows: DataFrame, decoded: DataFrame, label_col: str = "article_type_id", on_missing: str = "drop"
) -> DataFrame:
    """(image, label) examples: catalog rows with their RGB raster and chosen label."""
    examples = attach_images(rows.withColumn("label", F.col(label_col)), decoded, on_missing)
    extra = [c for c in ("source_split",) if c in rows.columns]
    kind = [c for c in ("format",) if c in decoded.columns]
    return examples.select(
        "split", *extra, "file_name", "row_no", "image_id", "label", *kind, "height", "width", "rgb"
    )


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """An (h, w), (h, w, 1), (h, w, 3) or (h, w, 4) array as (h, w, 3) RGB: grey repeated, alpha dropped."""
    a = np.asarray(pixels)
    if a.ndim == 2:
        a = a[..., None]
    if a.shape[2] == 1:
        return np.repeat(a, 3, axis=2)
    return a[..., :3]


def transform_images(
    images: DataFrame, *fns: Callable[[np.ndarray], np.ndarray], as_float: bool = False
) -> DataFrame:
    """Apply per-image functions left to right to (height, width, 3) uint8 arrays.

    Other columns (labels, ids) pass through unchanged.  A function may
    change the size; its result is stored back as RGB bytes with the new
    height and width.  With ``as_float`` the result is kept as it is, in place
    of ``rgb``: ``pixels`` holds its values row by row and ``channels`` how many
    belong to a pixel.  Runs on a few images at a time; an empty chain without
    ``as_float`` returns the input unchanged.
    """
    if not fns and not as_float:
        return images
    chain = list(fns)
    schema = images.schema
    if as_float:
        kept = [f for f in schema.fields if f.name not in ("rgb", "pixels", "channels")]
        pixels = T.StructField("pixels", T.ArrayType(T.FloatType()))
        schema = T.StructType([*kept, pixels, T.StructField("channels", T.IntegerType())])

    def transformed(data, h, w):
        if data is None:
            return None, h, w, None
        array = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), 3)
        for fn in chain:
            array = fn(array)
        if as_float:
            array = np.asarray(array, dtype=np.float32)
            channels = array.shape[2] if array.ndim == 3 else 1
            return array.ravel(), array.shape[0], array.shape[1], channels
        array = np.clip(to_rgb(array), 0, 255).astype(np.uint8)
        return np.ascontiguousarray(array).tobytes(), array.shape[0], array.shape[1], 3

    made = ["pixels" if as_float else "rgb", "height", "width", *(["channels"] if as_float else [])]
    types = {name: to_arrow_type(schema[name].dataType) for name in made}

    def apply(batches):
        for batch in in_slices(batches):
            results = [transformed(*row) for row in zip(*[batch[c].to_pylist() for c in ("rgb", "height", "width")])]
            new = {name: pa.array(values, type=types[name]) for name, values in zip(made, zip(*results))}
            yield pa.record_batch([new[name] if name in new else batch[name] for name in schema.names], names=schema.names)

    return images.mapInArrow(apply, schema)
