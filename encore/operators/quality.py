"""Data-quality reports on landed play files: line classes, repeats, resends, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import batch_date_of, day_start_micros, hours_between_micros
from encore.sources.plays import classify_play_lines, hand_parsed_lines, typed_plays

RESEND_SUFFIX = r"-resend(\.csv)$"


def delivery_name(file_name: str = "file_name"):
    """The delivery a file belongs to: its name without a '-resend' before '.csv'."""
    return F.regexp_replace(F.col(file_name), RESEND_SUFFIX, "$1")


def line_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per landed file: lines that are blank, clean rated, clean unrated or rejected."""
    c = classify_play_lines(lines)
    blank = F.col("value") == ""
    clean = F.col("clean")
    rated = F.col("rating").isNotNull()
    return c.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(clean & rated, 1)).alias("clean_rated"),
        F.count(F.when(clean & ~rated, 1)).alias("clean_unrated"),
        F.count(F.when(~clean & ~blank, 1)).alias("rejected"),
    )


def duplicate_lines_in_file(lines: DataFrame) -> DataFrame:
    """Non-empty values occurring at least twice within the same file, compared exactly.

    Nearly every value is a group of its own, so the lines are dealt out first:
    each task then counts a bounded number, and a very frequent value is
    counted in many tasks before its counts meet.
    """
    return (
        lines.where(F.col("value") != "")
        .select("file_name", "value", "line_no")
        .hint("rebalance", F.col("file_name"), F.col("line_no"))
        .groupBy("file_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no"))
        .where(F.col("occurrences") >= 2)
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per landed file: landed_at and number of lines."""
    return lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    )


def file_arrival_lag(lines: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per file: batch date, arrival, hours after the batch closed, and a late flag.

    The batch closes at 00:00 UTC the day after its date; ``lag_hours`` may be
    negative for a file that lands early.
    """
    files = file_summary(lines).withColumn("batch_date", batch_date_of("file_name"))
    lag = hours_between_micros(F.col("landed_at"), day_start_micros(F.col("batch_date"), 1))
    return files.select(
        "file_name",
        "batch_date",
        "landed_at",
        "lines",
        lag.alias("lag_hours"),
        (lag > late_after_hours).alias("late"),
    )


def daily_plays_by_batch_date(lines: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Plays, rated plays, users and late plays per batch date of the file they came in.

    A play is late when its file landed more than ``late_after_hours`` after
    00:00 UTC of its batch date; late files still count toward their own date.
    """
    typed = typed_plays(lines).withColumn("batch_date", batch_date_of("file_name"))
    cutoff = day_start_micros(F.col("batch_date")) + F.lit(late_after_hours * 3_600_000_000)
    late = F.unix_micros(F.col("landed_at")) > cutoff
    # Two levels (date and user, then date) count distinct users without
    # duplicating rows, and spread a busy day over its users.
    per_user = typed.groupBy("batch_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("n_rated"),
        F.count(F.when(late, 1)).alias("n_late"),
    )
    return per_user.groupBy("batch_date").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.sum("n_rated").cast("bigint").alias("rated_plays"),
        F.count("user_id").alias("users"),
        F.sum("n_late").cast("bigint").alias("late_plays"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Each resent file matched to its original, and whether the content is identical.

    Only the lines of resent files and of the originals they name are
    compared: originals are found with a semi join against the (small) set of
    names, then both sides are joined on (original, line_no).
    """
    resend = F.col("file_name").rlike(r"-resend\.csv$")
    resent_lines = lines.where(resend).select(
        F.col("file_name").alias("resend_file"),
        delivery_name().alias("original_file"),
        "line_no",
        F.col("value").alias("resent_value"),
        F.col("landed_at").alias("resent_at"),
    )
    wanted = resent_lines.select("original_file").distinct()
    original_lines = lines.join(
        wanted, lines["file_name"] == wanted["original_file"], "left_semi"
    ).select(
        F.col("file_name").alias("original_file"),
        "line_no",
        F.col("value").alias("original_value"),
        F.col("landed_at").alias("original_at"),
    )
    resend_files = resent_lines.select("resend_file", "original_file").distinct()
    paired = resent_lines.join(original_lines, ["original_file", "line_no"], "full_outer")
    # A line differs when one side lacks it or the values are not equal.
    differs = ~F.col("resent_value").eqNullSafe(F.col("original_value"))
    per_original = paired.groupBy("original_file").agg(
        F.count("resent_value").alias("lines"),
        F.count("original_value").alias("original_lines"),
        F.count(F.when(differs, 1)).alias("differing"),
        F.max("resent_at").alias("resent_at"),
        F.max("original_at").alias("original_at"),
    )
    present = F.col("original_lines") > 0
    return resend_files.join(per_original, "original_file", "left").select(
        "resend_file",
        "original_file",
        present.alias("original_present"),
        F.col("lines").cast("bigint").alias("lines"),
        (present & (F.col("differing") == 0)).alias("identical"),
        F.when(
            present,
            (F.unix_micros("resent_at") - F.unix_micros("original_at")).cast("double") / 3.6e9,
        ).alias("delay_hours"),
    )


def parser_disagreement(lines: DataFrame) -> DataFrame:
    """Non-empty lines on which the hand parser and the typed read disagree.

    A line agrees when the hand parser reads it and the typed read gives the
    same user and rating, or when the hand parser skips it and the typed read
    finds no rating.  Unparsable eligible lines never agree.
    """
    nonempty = lines.where(F.col("value") != "")
    typed = typed_plays(nonempty).select(
        *[c for c in nonempty.columns],
        F.col("user_id").alias("csv_user"),
        F.col("rating").alias("csv_rating"),
    )
    both = hand_parsed_lines(typed)
    parsed = F.col("eligible") & F.col("user_id").isNotNull() & F.col("rating").isNotNull()
    outcome = (
        F.when(~F.col("eligible"), "skipped").when(parsed, "parsed").otherwise("error")
    )
    agrees = (
        (parsed & F.col("csv_user").eqNullSafe(F.col("user_id")) & F.col("csv_rating").eqNullSafe(F.col("rating")))
        | (~F.col("eligible") & F.col("csv_rating").isNull())
    )
    return both.where(~agrees).select(
        "file_name",
        "line_no",
        "value",
        outcome.alias("line_outcome"),
        F.when(parsed, F.col("user_id")).alias("line_user"),
        F.when(parsed, F.col("rating")).alias("line_rating"),
        "csv_user",
        "csv_rating",
    )
