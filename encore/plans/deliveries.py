"""Upsert landed play files into a plays table keyed by delivery.

A delivery is a landed file name without its '-resend' suffix; of all files
that land for it only the latest counts.  A merge appends the clean lines of
new files and then registers every new file, those without a clean line
included.  Readers leave out the rows of superseded files, and of merges that
never came to register.  Nothing stored is rewritten or scanned to merge.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import MICROS_PER_DAY, batch_date_of
from encore.operators import quality
from encore.plans.common import by_folder
from encore.sources import plays as src

PLAYS_SCHEMA = (
    "delivery STRING, line_no BIGINT, file_name STRING, user_id INT, song_id INT, rating INT, "
    "landed_at TIMESTAMP, merge_id STRING, batch_date DATE"
)
FILES_SCHEMA = "delivery STRING, file_name STRING, landed_at TIMESTAMP, merge_id STRING"
COPY = ["file_name", "landed_at"]


def _landed_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """One row per registered file, or None before the first merge."""
    try:
        return spark.read.schema(FILES_SCHEMA).parquet(f"{table_dir}/files")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def merge_deliveries(incoming: DataFrame, table_dir: str) -> None:
    """Merge newly landed play lines into the delivery-keyed plays table at ``table_dir``.

    Files that are registered already, as in a replayed batch, change nothing.
    """
    merge_id = uuid.uuid4().hex
    # By name and time, as one name may land more than once.
    files = incoming.select(quality.delivery_name().alias("delivery"), *COPY).distinct()
    known = _landed_files(incoming.sparkSession, table_dir)
    lines = incoming
    if known is not None:
        # Few files land twice, so the lines are only looked up in a short list.
        lines = incoming.join(files.join(known.select(*COPY), COPY, "left_semi").select(*COPY), COPY, "left_anti")
        files = files.join(known.select(*COPY), COPY, "left_anti")
    rows = src.classify_play_lines(lines).where(F.col("clean")).select(
        quality.delivery_name().alias("delivery"),
        "line_no",
        "file_name",
        "user_id",
        "song_id",
        "rating",
        "landed_at",
        batch_date_of("file_name").cast("date").alias("batch_date"),
    )
    by_folder(rows, "batch_date").write.partitionBy("batch_date").parquet(f"{table_dir}/plays/merge_id={merge_id}")
    files.write.parquet(f"{table_dir}/files/merge_id={merge_id}")


def merge_by_arrival(landed: DataFrame, table_dir: str, staging_dir: str) -> None:
    """Merge landed play lines one UTC day of arrival at a time, oldest first, as a daily job would.

    The lines are staged in one folder per day first, so each merge reads only its own.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / MICROS_PER_DAY).cast("int"))
    by_folder(landed.withColumn("day", day), "day").write.partitionBy("day").parquet(staging_dir)
    staged = landed.sparkSession.read.schema(f"{src.PLAY_LINES_SCHEMA}, day DATE").parquet(staging_dir)
    days = [row["day"] for row in staged.select("day").distinct().orderBy("day").collect()]
    for wave in [staged.where(F.col("day") == day) for day in days] or [staged]:
        merge_deliveries(wave.drop("day"), table_dir)


def read_delivery_table(spark: SparkSession, table_dir: str, *more: str) -> DataFrame:
    """The latest clean plays of each delivery: delivery, line_no, file_name, user_id, song_id, rating.

    ``more`` names further stored columns; a filter on ``batch_date`` then reads only those dates.
    """
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{table_dir}/files")
    latest = files.groupBy("delivery").agg(F.max(F.struct("landed_at", "file_name")).alias("latest"))
    superseded = files.join(latest, "delivery").where(F.struct("landed_at", "file_name") != F.col("latest"))
    plays = spark.read.schema(PLAYS_SCHEMA).parquet(f"{table_dir}/plays")
    return (
        plays.join(files.select("merge_id").distinct(), "merge_id", "left_semi")
        .join(superseded.select(*COPY), COPY, "left_anti")
        .select("delivery", "line_no", "file_name", "user_id", "song_id", "rating", *more)
    )
