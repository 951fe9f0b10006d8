"""Weekly song charts, published from the plays table and corrected when late files land.

'<folder>/plays' is the delivery-keyed plays table.  Every publication writes a
new edition of all charts to '<folder>/charts/<edition>', a folder per week
inside, and then notes it in '<folder>/editions', so readers see whole editions
only.  Plays are counted again only for the weeks that the new files belong to.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import batch_date_of, day_start_micros
from encore.operators.quality import RESEND_SUFFIX
from encore.plans.common import conform, output_dir, table_path
from encore.plans.deliveries import merge_deliveries, read_delivery_table
from encore.plans.quality import PLAYS_RESEND_MERGE_SQL
from encore.sources import plays as src

RANKS = "week_start DATE, rank INT, song_id INT, plays BIGINT"
CHART = f"{RANKS}, previous_rank INT, peak_rank INT, weeks_on_chart INT"
EDITIONS = "number INT, edition STRING"


def week_start(date: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(F.next_day(date, "Mon"), 7)


def weekly_ranks(plays: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` most played songs of each week; ties go to the smaller song_id.  ``plays`` has batch_date and song_id."""
    counts = plays.groupBy(week_start(F.col("batch_date")).alias("week_start"), "song_id").agg(F.count(F.lit(1)).alias("plays"))
    order = Window.partitionBy("week_start").orderBy(F.desc("plays"), "song_id")
    return conform(counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size), RANKS)


def with_history(ranks: DataFrame) -> DataFrame:
    """Adds each song's rank in the calendar week before, its best rank so far and its number of weeks so far."""
    weeks = Window.partitionBy("song_id").orderBy("week_start")
    before = F.lag(F.struct("week_start", "rank")).over(weeks)
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = ranks.withColumns(
        {"before": before, "peak_rank": F.min("rank").over(so_far), "weeks_on_chart": F.count(F.lit(1)).over(so_far)}
    )
    follows = F.col("before.week_start") == F.date_sub("week_start", 7)
    return conform(history.withColumn("previous_rank", F.when(follows, F.col("before.rank"))), CHART)


def _last_edition(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    try:
        last = spark.read.schema(EDITIONS).parquet(f"{folder}/editions").orderBy(F.desc("number")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return 0, None
        raise
    return (last["number"], last["edition"]) if last else (0, None)


def read_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The charts of the last edition; no rows before the first."""
    edition = _last_edition(spark, folder)[1]
    if edition is None:
        return spark.createDataFrame([], CHART)
    return conform(spark.read.schema(CHART).parquet(f"{folder}/charts/{edition}"), CHART)


def publish_charts(landed: DataFrame, folder: str, size: int = 100) -> None:
    """Merge newly landed play lines and publish charts in which their weeks are counted anew.

    Publishing the same files again, as after a failed run, changes nothing.
    """
    spark = landed.sparkSession
    merge_deliveries(landed, f"{folder}/plays")
    own_week = week_start(batch_date_of("file_name"))
    # A week per chart, so a short list.
    weeks = [row[0] for row in landed.select(own_week).distinct().collect() if row[0] is not None]
    plays = read_delivery_table(spark, f"{folder}/plays", "batch_date")
    changed = weekly_ranks(plays.where(week_start(F.col("batch_date")).isin(weeks)), size)
    kept = read_charts(spark, folder).where(~F.col("week_start").isin(weeks))
    edition = uuid.uuid4().hex
    charts = with_history(kept.select(changed.columns).unionByName(changed))
    charts.repartition("week_start").write.partitionBy("week_start").parquet(f"{folder}/charts/{edition}")
    number = _last_edition(spark, folder)[0] + 1
    spark.createDataFrame([(number, edition)], EDITIONS).write.mode("append").parquet(f"{folder}/editions")


def weekly_song_chart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 100 most played songs of every week with their chart history.

    The files that landed within two days of their date are published first;
    the late and resent ones then correct those charts.
    """
    folder = output_dir(spark, "weekly_song_chart", out_dir)
    lines = src.read_play_lines(spark, table_path(tables_dir, "play_lines"), heavy=True)
    in_time = F.unix_micros("landed_at") < day_start_micros(batch_date_of("file_name"), 2)
    first = F.coalesce(in_time, F.lit(False)) & ~F.col("file_name").rlike(RESEND_SUFFIX)
    publish_charts(lines.where(first), folder)
    publish_charts(lines.where(~first), folder)
    return read_charts(spark, folder)


# Equivalent SQL (DuckDB, over a ``play_lines`` view).
WEEKLY_SONG_CHART_SQL = f"""
WITH dated AS (SELECT song_id, TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS batch_date
               FROM ({PLAYS_RESEND_MERGE_SQL})),
     counts AS (SELECT CAST(date_trunc('week', batch_date) AS DATE) AS week_start, song_id, count(*) AS plays
                FROM dated WHERE batch_date IS NOT NULL GROUP BY ALL),
     ranks AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS rank FROM counts
               QUALIFY rank <= 100)
SELECT r.week_start, r.rank, r.song_id, r.plays,
       (SELECT p.rank FROM ranks p WHERE p.song_id = r.song_id AND p.week_start = r.week_start - 7) AS previous_rank,
       min(r.rank) OVER so_far AS peak_rank, count(*) OVER so_far AS weeks_on_chart
FROM ranks r WINDOW so_far AS (PARTITION BY r.song_id ORDER BY r.week_start)
"""
