"""Jobs over the image folder and the catalog rows that refer to it.

Files are decoded once each (Arrow-batched pandas UDF) and then joined to
catalog rows by path; the raster side is never broadcast.  Jobs that only
need to know whether a file decodes use the lighter check, which skips
building rasters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog as cat
from encore.operators import images as img
from encore.operators.features import files_of
from encore.operators.photos import decode_photos
from encore.plans.common import conform, materialize, output_dir, table_path
from encore.sources.catalog import read_catalog_rows
from encore.sources.images import read_image_files

DECODED_COLUMNS = "image_id BIGINT, height INT, width INT, source_channels INT, rgb BINARY"
EXAMPLE_COLUMNS = (
    "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, label INT, height INT, width INT, rgb BINARY"
)
PHOTO_COLUMNS = EXAMPLE_COLUMNS.replace("height INT", "format STRING, height INT")
MERGED_EXAMPLE_COLUMNS = (
    "split STRING, source_split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, "
    "label INT, height INT, width INT, rgb BINARY"
)


def image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_image_files(spark, table_path(tables_dir, "image_files"))


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog_rows(spark, table_path(tables_dir, "catalog_rows"))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_photos(image_files(spark, tables_dir))


def checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_photos(image_files(spark, tables_dir), plain=img.check_images)


def write_decoded_images(files: DataFrame, out_dir: str) -> tuple[str, str]:
    """Decode files once into a staging table, then split it into images and quarantine.

    The staging table cuts the lineage, so the UDF runs once per file even
    though two tables are written from it.
    """
    staging = f"{out_dir}/_decoded"
    decode_photos(files, f"{out_dir}/_coded").write.mode("overwrite").parquet(staging)
    spark = files.sparkSession
    staged = spark.read.parquet(staging)
    images_path = f"{out_dir}/images"
    quarantine_path = f"{out_dir}/quarantine"
    img.decoded_images(staged).write.mode("overwrite").parquet(images_path)
    img.image_quarantine(staged).write.mode("overwrite").parquet(quarantine_path)
    return images_path, quarantine_path


def image_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the image folder; write the image table and the quarantine; return the image table."""
    target = output_dir(spark, "image_ingest", out_dir)
    images_path, _ = write_decoded_images(image_files(spark, tables_dir), target)
    return conform(spark.read.parquet(images_path), DECODED_COLUMNS)


def decoded_image_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The image table of ``image_ingest`` without writing it."""
    return conform(img.decoded_images(decoded(spark, tables_dir)), DECODED_COLUMNS)


def image_channel_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decodable image: size, source channels and RGB channel sums."""
    return conform(
        img.image_channel_sums(decoded(spark, tables_dir)),
        "image_id BIGINT, height INT, width INT, source_channels INT, r_sum BIGINT, g_sum BIGINT, b_sum BIGINT",
    )


def image_format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per decoded format, and per reason for undecodable files."""
    return conform(
        img.image_format_counts(checked(spark, tables_dir)),
        "status STRING, source_channels INT, height INT, width INT, files BIGINT, bytes BIGINT",
    )


def duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty files with byte-identical content under different ids."""
    return conform(
        img.duplicate_images(image_files(spark, tables_dir)),
        "path STRING, group_path STRING, group_size BIGINT, length BIGINT",
    )


def orphan_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files that no catalog row refers to."""
    return conform(
        img.orphan_images(image_files(spark, tables_dir), catalog_rows(spark, tables_dir)),
        "path STRING, image_id BIGINT, length BIGINT, modification_time TIMESTAMP",
    )


def missing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose image is missing, empty or undecodable."""
    return conform(
        img.missing_images(catalog_rows(spark, tables_dir), checked(spark, tables_dir)),
        "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, reason STRING",
    )


def usable_examples_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and label: rows, rows with a usable image, rows lost."""
    return conform(
        img.usable_examples_by_label(catalog_rows(spark, tables_dir), checked(spark, tables_dir)),
        "split STRING, label INT, rows BIGINT, usable BIGINT, lost BIGINT",
    )


def _examples(spark: SparkSession, tables_dir: str, rows: DataFrame, label_col: str, strict: bool) -> DataFrame:
    on_missing = "fail" if strict else "drop"
    # Only files that some row needs are decoded.
    files = files_of(image_files(spark, tables_dir), rows)
    return img.labelled_examples(rows, decode_photos(files), label_col, on_missing)


def catalog_labelled_examples_table(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """(image, label) examples of all five splits, computed without writing."""
    examples = _examples(spark, tables_dir, catalog_rows(spark, tables_dir), "article_type_id", strict)
    return conform(examples, EXAMPLE_COLUMNS)


def catalog_labelled_examples(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the examples table by split and the report of rows without a usable image.

    Returns the examples table.  With ``strict`` the job fails on the first
    catalog row whose image is missing or undecodable.
    """
    target = output_dir(spark, "catalog_labelled_examples", out_dir)
    rows = catalog_rows(spark, tables_dir)
    examples = _examples(spark, tables_dir, rows, "article_type_id", strict)
    examples.write.mode("overwrite").partitionBy("split").parquet(f"{target}/examples")
    img.missing_images(rows, checked(spark, tables_dir)).write.mode("overwrite").parquet(f"{target}/missing")
    return conform(spark.read.schema(EXAMPLE_COLUMNS).parquet(f"{target}/examples"), EXAMPLE_COLUMNS)


def photo_folder_examples(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Catalog rows with their photo, JPEG or PNG, as labelled RGB examples.

    Writes '<out>/examples' and '<out>/missing', the rows without a usable
    photo and why; every row is in one of them.  With ``strict`` the job fails
    on the first row whose photo is missing or undecodable.
    """
    target = output_dir(spark, "photo_folder_examples", out_dir)
    rows = catalog_rows(spark, tables_dir)
    photos = decode_photos(files_of(image_files(spark, tables_dir), rows), f"{target}/coded")
    photos = materialize(photos, "photos", f"{target}/photos")
    examples = img.labelled_examples(rows, photos, "article_type_id", "fail" if strict else "drop")
    examples.write.mode("overwrite").partitionBy("split").parquet(f"{target}/examples")
    img.missing_images(rows, photos).write.mode("overwrite").parquet(f"{target}/missing")
    return conform(spark.read.schema(PHOTO_COLUMNS).parquet(f"{target}/examples"), PHOTO_COLUMNS)


def category_labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples of main_test and main_support labelled by category."""
    rows = catalog_rows(spark, tables_dir).where(F.col("split").isin("main_test", "main_support"))
    return conform(_examples(spark, tables_dir, rows, "category_id", False), EXAMPLE_COLUMNS)


def first_ten_classes_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples of train and main_test restricted to article types 0 to 9."""
    rows = cat.filter_labels(
        cat.with_label(catalog_rows(spark, tables_dir).where(F.col("split").isin("train", "main_test"))),
        range(0, 10),
    ).drop("label")
    return conform(_examples(spark, tables_dir, rows, "article_type_id", False), EXAMPLE_COLUMNS)


def merged_labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples of merged_test and merged_support, main and new classes together."""
    rows = cat.merged_splits(catalog_rows(spark, tables_dir))
    return conform(_examples(spark, tables_dir, rows, "article_type_id", False), MERGED_EXAMPLE_COLUMNS)


def flip_horizontal(pixels: np.ndarray) -> np.ndarray:
    """Mirror an image left to right."""
    return pixels[:, ::-1, :]


def resize_nearest(height: int, width: int) -> Callable[[np.ndarray], np.ndarray]:
    """A nearest-neighbour resize to (height, width)."""

    def resize(pixels: np.ndarray) -> np.ndarray:
        rows = (np.arange(height) * pixels.shape[0]) // height
        cols = (np.arange(width) * pixels.shape[1]) // width
        return pixels[rows][:, cols]

    return resize


def image_transform_chain(
    spark: SparkSession,
    tables_dir: str,
    fns: tuple[Callable[[np.ndarray], np.ndarray], ...] | None = None,
) -> DataFrame:
    """Examples of every split with a chain of per-image functions applied, labels unchanged.

    The default chain resizes to 16 x 12 and mirrors, the kind of fixed-size
    preprocessing a model's input needs.
    """
    chain = fns if fns is not None else (resize_nearest(16, 12), flip_horizontal)
    examples = _examples(spark, tables_dir, catalog_rows(spark, tables_dir), "article_type_id", False)
    return conform(img.transform_images(examples, *chain), EXAMPLE_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over ``image_files`` and ``catalog_rows`` views) for
# the jobs above that need no decoding.
# ---------------------------------------------------------------------------

DUPLICATE_IMAGES_SQL = """
WITH groups AS (SELECT content, min(path) AS group_path, CAST(count(*) AS BIGINT) AS group_size
                FROM image_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2)
SELECT f.path, g.group_path, g.group_size, f.length
FROM image_files f JOIN groups g ON f.content = g.content
WHERE f.length > 0
"""

ORPHAN_IMAGES_SQL = """
SELECT path, image_id, length, timezone('UTC', modification_time) AS modification_time
FROM (SELECT *, TRY_CAST(regexp_extract(path, '([^/]+?)(\\.[^./]*)?$', 1) AS BIGINT) AS image_id FROM image_files)
WHERE image_id IS NULL OR image_id NOT IN (SELECT image_id FROM catalog_rows)
"""
