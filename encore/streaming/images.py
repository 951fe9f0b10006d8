"""Image files as a stream: decode new files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import images as img
from encore.operators.photos import decode_photos
from encore.sources.images import IMAGE_FILES_SCHEMA
from encore.streaming.sinks import read_batches, run_until_caught_up, write_batch

BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
DECODED_SCHEMA = "image_id BIGINT, height INT, width INT, source_channels INT, rgb BINARY"


def image_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, packed: bool = False
) -> DataFrame:
    """A stream of (path, modification_time, length, content) for image files landing in ``folder``.

    With ``packed`` they land as parquet files with these columns, many images
    in each: millions of small files would take far longer to list and open
    than to decode.
    """
    reader = spark.readStream.option("latestFirst", False).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if packed:
        return reader.schema(IMAGE_FILES_SCHEMA).parquet(folder)
    files = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(folder)
    return files.select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def ingest_image_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Decode each batch of new files; append images and quarantine undecodable files."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = decode_photos(batch, f"{out_dir}/coded").persist()
        try:
            write_batch(img.decoded_images(staged), f"{out_dir}/images", batch_id)
            write_batch(img.image_quarantine(staged), f"{out_dir}/quarantine", batch_id)
        finally:
            staged.unpersist()

    return run_until_caught_up(stream, handle, checkpoint_dir)


def ingested_images(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decoded image table written by :func:`ingest_image_stream`."""
    return read_batches(spark, f"{out_dir}/images", DECODED_SCHEMA)
