"""Image files: the raw bytes of each file, keyed by the image id in its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from encore.sources.layout import spread

IMAGE_FILES_SCHEMA = "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Image files stored as a table (path, modification_time, length, content)."""
    return spread(spark.read.schema(IMAGE_FILES_SCHEMA).parquet(path), ["path"])


def read_image_folder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """List an image folder with Spark's binary file source, in the same shape.

    ``path`` is made relative to ``root`` when given, so ids and joins do not
    depend on where the folder is mounted.  Spark's file sources skip files
    of zero bytes, so empty files do not appear here (nor in the image
    stream); a file listing table such as ``image_files`` does show them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    path = F.col("path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        path = F.regexp_replace(path, r"^(file:)?/*" + _escape(prefix.lstrip("/")), "")
    return files.select(
        path.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def image_id_of(path: Column | str) -> Column:
    """Image id from a path's file stem ('images/<digits>.jpg' gives <digits>) as BIGINT."""
    c = F.col(path) if isinstance(path, str) else path
    stem = F.regexp_extract(c, r"([^/]+?)(\.[^./]*)?$", 1)
    return F.when(stem.rlike(r"^[0-9]+$"), stem.try_cast("bigint"))


def image_path_for(image_id: Column | str, img_dir: str = "images", ext: str = "jpg") -> Column:
    """'<img_dir>/<image_id>.<ext>', without doubling a trailing '/' on ``img_dir``."""
    c = F.col(image_id) if isinstance(image_id, str) else image_id
    base = img_dir[:-1] if img_dir.endswith("/") else img_dir
    prefix = f"{base}/" if base else "/"
    return F.concat(F.lit(prefix), c.cast("string"), F.lit(f".{ext}"))


def _escape(text: str) -> str:
    specials = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in text)
