"""Play files as a stream: incremental ingest and running aggregates.

Landed play lines arrive as new files in a landing folder (parquet files of
play lines; see ``encore.sources.plays``).  The file source hands out files
oldest first, ``maxFilesPerTrigger`` bounds a micro-batch, and the
checkpoint records which files each batch held, so a restart neither skips
nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import ratings
from encore.sources import plays as src
from encore.streaming.sinks import latest_per_key, read_batches, run_until_caught_up, write_batch


def landed_play_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of play lines from files as they land in ``landing_dir``."""
    reader = spark.readStream.schema(src.PLAY_LINES_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def landed_csv_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of play lines from raw CSV files landing in ``landing_dir``.

    Each file is read whole and split into numbered lines, the same shape as
    :func:`landed_play_stream`; ``file_name`` is the file's path and
    ``landed_at`` its modification time.  Reading whole files keeps line
    numbers exact within a micro-batch; landed files are tens of MB, well
    inside one task's memory.
    """
    reader = spark.readStream.option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(landing_dir, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )
    body = F.regexp_replace(F.col("content"), r"\r?\n\z", "")
    lines = files.where(F.col("content") != "").select(
        "file_name", "landed_at", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "value")
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value", "landed_at")


def ingest_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Classify each batch of landed lines; append clean rows and quarantined lines.

    Clean rows go to '<out_dir>/plays', the rest to '<out_dir>/quarantine',
    each batch under its own batch folder (rewritten if the batch is replayed).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = src.classify_play_lines(batch)
        write_batch(
            classified.where(F.col("clean")).select("file_name", "line_no", "user_id", "song_id", "rating"),
            f"{out_dir}/plays",
            batch_id,
        )
        write_batch(
            classified.where(~F.col("clean")).select("file_name", "line_no", "value", "reason"),
            f"{out_dir}/quarantine",
            batch_id,
        )

    return run_until_caught_up(stream, handle, checkpoint_dir, name=None)


def ingested_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean plays table written by :func:`ingest_stream`."""
    schema = "file_name STRING, line_no BIGINT, user_id INT, song_id INT, rating INT"
    return read_batches(spark, f"{out_dir}/plays", schema)


def song_count_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Running plays per song (typed read, NULL song its own group) kept in checkpointed state.

    Each batch writes the songs whose counts changed; counts only grow, so
    the current table is the largest count per song.
    """
    counts = ratings.song_play_counts(src.typed_plays(stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/song_counts", batch_id)

    return run_until_caught_up(counts, handle, checkpoint_dir, output_mode="update")


def current_song_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current running count per song.

    Reads the latest snapshot written by :func:`compact_song_counts` (if any)
    and only the update batches written after it; counts only grow, so the
    largest count per song is the current one.
    """
    updates = read_batches(spark, f"{out_dir}/song_counts", "song_id INT, play_count BIGINT")
    snapshots = read_batches(spark, f"{out_dir}/song_count_snapshots", "song_id INT, play_count BIGINT")
    upto = snapshots.agg(F.max("batch_id")).scalar()
    latest = snapshots.where(F.col("batch_id") == upto)
    newer = updates.where(upto.isNull() | (F.col("batch_id") > upto))
    return latest_per_key(latest.unionByName(newer), ["song_id"], "play_count").select("song_id", "play_count")


def compact_song_counts(spark: SparkSession, out_dir: str) -> None:
    """Write the current counts as a snapshot, so later reads skip older update batches.

    The snapshot is stored under the id of the newest batch it covers; it can
    run while the stream keeps appending, since it only reads finished
    batches and writes a folder of its own.
    """
    updates = read_batches(spark, f"{out_dir}/song_counts", "song_id INT, play_count BIGINT")
    newest = updates.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    current = current_song_counts(spark, out_dir)
    write_batch(current, f"{out_dir}/song_count_snapshots", newest)


def user_totals_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, min_ratings: int = 10):
    """Running hand-parsed rating totals per user, and the Q3 answer after every batch.

    Totals live in checkpointed state (one row per user).  The aggregation
    runs in complete mode, so each batch sees every user's current totals
    and writes the current best-average user (smallest id on a tie) to
    '<out_dir>/best_user/batch_id=<id>'; reading the answer never has to
    replay earlier batches.
    """
    totals = ratings.user_rating_totals(src.parse_rating_lines(stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = ratings.top_user_min_id(ratings.user_avg_rating(ratings.active_users(batch, min_ratings)))
        write_batch(best, f"{out_dir}/best_user", batch_id)

    return run_until_caught_up(totals, handle, checkpoint_dir, output_mode="complete")


def current_best_user(spark: SparkSession, out_dir: str) -> DataFrame:
    """The Q3 answer written by the latest batch of :func:`user_totals_stream` (no rows if none qualifies)."""
    answers = read_batches(spark, f"{out_dir}/best_user", "user_id INT, avg_rating DOUBLE")
    latest = answers.agg(F.max("batch_id")).scalar()
    return answers.where(F.col("batch_id") == latest).select("user_id", "avg_rating")


def delivery_merge_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str):
    """Merge each batch of landed files into the delivery-keyed plays table.

    A replayed batch merges the same files again, which rewrites the same
    rows, so the table stays exactly-once.
    """
    from encore.plans.deliveries import merge_deliveries

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(batch, table_dir)

    return run_until_caught_up(stream, handle, checkpoint_dir)
