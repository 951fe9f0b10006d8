"""Jobs that audit and ingest the landed play files.

``plays_ingest`` is the validated load: clean lines go to a typed plays
table, every other line to a quarantine table with a reason, and the two
together account for every input line.  The reports (line classes, repeats,
resends, arrival lag, parser disagreement) read the same landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import batch_date_of
from encore.operators import quality
from encore.plans.common import by_folder, conform, output_dir, table_path
from encore.sources import plays as src

PLAYS_TABLE_COLUMNS = "file_name STRING, line_no BIGINT, user_id INT, song_id INT, rating INT"
QUARANTINE_COLUMNS = "file_name STRING, line_no BIGINT, value STRING, reason STRING"


def _lines(spark: SparkSession, tables_dir: str, heavy: bool = False) -> DataFrame:
    return src.read_play_lines(spark, table_path(tables_dir, "play_lines"), heavy)


def line_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: blank, clean rated, clean unrated and rejected lines."""
    return conform(
        quality.line_quality_by_file(_lines(spark, tables_dir)),
        "file_name STRING, landed_at TIMESTAMP, lines BIGINT, blank BIGINT, "
        "clean_rated BIGINT, clean_unrated BIGINT, rejected BIGINT",
    )


def duplicate_lines_in_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty values repeated within one landed file."""
    return conform(
        quality.duplicate_lines_in_file(_lines(spark, tables_dir)),
        "file_name STRING, value STRING, occurrences BIGINT, first_line_no BIGINT",
    )


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: batch date, arrival, lag after the batch closed, late flag."""
    return conform(
        quality.file_arrival_lag(_lines(spark, tables_dir)),
        "file_name STRING, batch_date DATE, landed_at TIMESTAMP, lines BIGINT, lag_hours DOUBLE, late BOOLEAN",
    )


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resent file, its original and whether the content is identical."""
    return conform(
        quality.resent_files(_lines(spark, tables_dir)),
        "resend_file STRING, original_file STRING, original_present BOOLEAN, lines BIGINT, "
        "identical BOOLEAN, delay_hours DOUBLE",
    )


def parser_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines on which the hand parser and the typed read disagree."""
    return conform(
        quality.parser_disagreement(_lines(spark, tables_dir, heavy=True)),
        "file_name STRING, line_no BIGINT, value STRING, line_outcome STRING, line_user INT, "
        "line_rating INT, csv_user INT, csv_rating INT",
    )


def ingest_play_lines(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Classify landed lines once and write them routed by outcome.

    One write, partitioned by ``outcome`` and batch date, produces the clean
    plays table ('<out_dir>/lines/outcome=plays') and the quarantine
    ('<out_dir>/lines/outcome=quarantine'), so each line is parsed once.
    The write replaces the folder, so a retried job leaves one copy.
    Returns the two table paths; raises if they do not add up to the input.
    """
    classified = src.classify_play_lines(lines).select(
        F.when(F.col("clean"), "plays").otherwise("quarantine").alias("outcome"),
        batch_date_of("file_name").alias("batch_date"),
        "file_name",
        "line_no",
        "user_id",
        "song_id",
        "rating",
        F.when(~F.col("clean"), F.col("value")).alias("value"),
        "reason",
    )
    routed = f"{out_dir}/lines"
    folders = ["outcome", "batch_date"]
    by_folder(classified, *folders).write.mode("overwrite").partitionBy(*folders).parquet(routed)
    spark = lines.sparkSession
    written = spark.read.schema("line_no BIGINT").parquet(routed).count()
    expected = lines.count()
    if written != expected:
        raise RuntimeError(f"ingest lost lines: {expected} in, {written} written")
    return f"{routed}/outcome=plays", f"{routed}/outcome=quarantine"


def plays_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate landed lines; write the clean plays table and the quarantine; return the plays table."""
    target = output_dir(spark, "plays_ingest", out_dir)
    ingest_play_lines(_lines(spark, tables_dir, heavy=True), target)
    # Read from the folder of both outcomes, as a log without a clean line leaves none of plays.
    lines = spark.read.schema(f"{PLAYS_TABLE_COLUMNS}, outcome STRING").parquet(f"{target}/lines")
    return conform(lines.where("outcome = 'plays'"), PLAYS_TABLE_COLUMNS)


def clean_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean plays of ``plays_ingest`` computed without writing."""
    classified = src.classify_play_lines(_lines(spark, tables_dir))
    return conform(classified.where(F.col("clean")), PLAYS_TABLE_COLUMNS)


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of ``plays_ingest`` computed without writing."""
    classified = src.classify_play_lines(_lines(spark, tables_dir))
    return conform(classified.where(~F.col("clean")), QUARANTINE_COLUMNS)


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per batch date and reason, the ingest's rejection profile."""
    classified = src.classify_play_lines(_lines(spark, tables_dir)).where(~F.col("clean"))
    counts = classified.groupBy(batch_date_of("file_name").alias("batch_date"), "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_name").alias("files")
    )
    return conform(counts, "batch_date DATE, reason STRING, lines BIGINT, files BIGINT")


RESEND_MERGE_COLUMNS = (
    "delivery STRING, line_no BIGINT, file_name STRING, user_id INT, song_id INT, rating INT"
)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Clean lines of the surviving file of each delivery.

    A delivery is a file name without its '-resend' suffix; the file with
    the latest ``landed_at`` (then the greater name) replaces the others.
    Winners are picked on one row per file; the lines are then filtered with
    an anti join on the superseded files only, a list as small as the number
    of resends, so the lines themselves are not shuffled to find them.
    """
    copy = ["landed_at", "file_name"]
    files = lines.select(quality.delivery_name().alias("delivery"), *copy).distinct()
    winners = files.groupBy("delivery").agg(F.max(F.struct(*copy)).alias("winner"))
    superseded = files.join(winners, "delivery").where(F.struct(*copy) != F.col("winner")).select(*copy)
    kept = lines.join(superseded, copy, "left_anti")
    classified = src.classify_play_lines(kept).where(F.col("clean"))
    return classified.withColumn("delivery", quality.delivery_name())


def plays_resend_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landed files into a delivery-keyed plays table and return the table.

    A resent file replaces its earlier delivery instead of adding to it.  The
    merge writer (``encore.plans.deliveries.merge_deliveries``) also takes
    later batches of files one at a time.
    """
    from encore.plans.deliveries import merge_deliveries, read_delivery_table

    target = output_dir(spark, "plays_resend_merge", out_dir)
    merge_deliveries(_lines(spark, tables_dir, heavy=True), f"{target}/plays")
    return conform(read_delivery_table(spark, f"{target}/plays"), RESEND_MERGE_COLUMNS)


def plays_delivery_upsert_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The delivery-keyed plays table after merging the landed files one day of arrival at a time.

    It equals the table that ``plays_resend_merge`` builds in one go.
    """
    from encore.plans.deliveries import merge_by_arrival, read_delivery_table

    target = output_dir(spark, "plays_delivery_upsert_state", out_dir)
    merge_by_arrival(_lines(spark, tables_dir, heavy=True), f"{target}/plays", f"{target}/landed")
    return conform(read_delivery_table(spark, f"{target}/plays"), RESEND_MERGE_COLUMNS)


def latest_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows ``plays_resend_merge`` keeps, computed without writing."""
    return conform(latest_deliveries(_lines(spark, tables_dir)), RESEND_MERGE_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a ``play_lines`` view) for the jobs above.
# ---------------------------------------------------------------------------

PLAYS_INGEST_SQL = f"""
SELECT file_name, line_no, user_id, song_id, rating FROM ({src.CLEAN_PLAYS_SQL})
"""

LINE_QUALITY_BY_FILE_SQL = f"""
WITH clean AS (SELECT file_name, line_no, rating FROM ({src.CLEAN_PLAYS_SQL}))
SELECT l.file_name, timezone('UTC', max(l.landed_at)) AS landed_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE l.value = '') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE c.line_no IS NOT NULL AND c.rating IS NOT NULL) AS BIGINT) AS clean_rated,
       CAST(count(*) FILTER (WHERE c.line_no IS NOT NULL AND c.rating IS NULL) AS BIGINT) AS clean_unrated,
       CAST(count(*) FILTER (WHERE c.line_no IS NULL AND l.value <> '') AS BIGINT) AS rejected
FROM play_lines l LEFT JOIN clean c ON l.file_name = c.file_name AND l.line_no = c.line_no
GROUP BY l.file_name
"""

DUPLICATE_LINES_IN_FILE_SQL = """
SELECT file_name, value, CAST(count(*) AS BIGINT) AS occurrences, min(line_no) AS first_line_no
FROM play_lines WHERE value <> '' GROUP BY file_name, value HAVING count(*) >= 2
"""

FILE_ARRIVAL_LAG_SQL = """
SELECT file_name, batch_date, timezone('UTC', landed_at) AS landed_at, lines,
       CAST(epoch_us(landed_at) - ((batch_date - DATE '1970-01-01') + 1) * 86400000000 AS DOUBLE) / 3600000000 AS lag_hours,
       CAST(epoch_us(landed_at) - ((batch_date - DATE '1970-01-01') + 1) * 86400000000 AS DOUBLE) / 3600000000 > 24 AS late
FROM (SELECT file_name, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS lines,
             TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS batch_date
      FROM play_lines GROUP BY file_name)
"""

RESENT_FILES_SQL = """
WITH resent AS (SELECT file_name AS resend_file, regexp_replace(file_name, '-resend(\\.csv)$', '\\1') AS original_file,
                       line_no, value, landed_at
                FROM play_lines WHERE regexp_matches(file_name, '-resend\\.csv$')),
     files AS (SELECT DISTINCT resend_file, original_file FROM resent),
     originals AS (SELECT file_name AS original_file, line_no, value, landed_at FROM play_lines
                   WHERE file_name IN (SELECT original_file FROM files)),
     paired AS (SELECT coalesce(r.original_file, o.original_file) AS original_file,
                       r.value AS resent_value, o.value AS original_value, r.landed_at AS resent_at, o.landed_at AS original_at
                FROM resent r FULL OUTER JOIN originals o ON r.original_file = o.original_file AND r.line_no = o.line_no),
     per AS (SELECT original_file, count(resent_value) AS lines, count(original_value) AS original_lines,
                    count(*) FILTER (WHERE resent_value IS DISTINCT FROM original_value) AS differing,
                    max(resent_at) AS resent_at, max(original_at) AS original_at
             FROM paired GROUP BY original_file)
SELECT f.resend_file, f.original_file, p.original_lines > 0 AS original_present, CAST(p.lines AS BIGINT) AS lines,
       (p.original_lines > 0 AND p.differing = 0) AS identical,
       CASE WHEN p.original_lines > 0 THEN CAST(epoch_us(p.resent_at) - epoch_us(p.original_at) AS DOUBLE) / 3600000000 END AS delay_hours
FROM files f JOIN per p ON f.original_file = p.original_file
"""

PARSER_DISAGREEMENT_SQL = f"""
WITH h AS ({src.HAND_PARSED_SQL}), t AS ({src.TYPED_PLAYS_SQL}),
     j AS (SELECT t.file_name, t.line_no, t.value, h.eligible,
                  h.eligible AND h.user_id IS NOT NULL AND h.rating IS NOT NULL AS parsed,
                  h.user_id, h.rating, t.user_id AS csv_user, t.rating AS csv_rating
           FROM t JOIN h ON t.file_name = h.file_name AND t.line_no = h.line_no)
SELECT file_name, line_no, value,
       CASE WHEN NOT eligible THEN 'skipped' WHEN parsed THEN 'parsed' ELSE 'error' END AS line_outcome,
       CASE WHEN parsed THEN user_id END AS line_user, CASE WHEN parsed THEN rating END AS line_rating,
       csv_user, csv_rating
FROM j
WHERE NOT ((parsed AND csv_user IS NOT DISTINCT FROM user_id AND csv_rating IS NOT DISTINCT FROM rating)
           OR (NOT eligible AND csv_rating IS NULL))
"""

PLAYS_RESEND_MERGE_SQL = f"""
WITH files AS (SELECT DISTINCT file_name, landed_at, regexp_replace(file_name, '-resend(\\.csv)$', '\\1') AS delivery
               FROM play_lines),
     winners AS (SELECT delivery, max({{'landed_at': landed_at, 'file_name': file_name}}) AS latest FROM files GROUP BY delivery)
SELECT w.delivery, c.line_no, c.file_name, c.user_id, c.song_id, c.rating
FROM ({src.CLEAN_PLAYS_SQL}) c
JOIN winners w ON c.file_name = w.latest.file_name AND c.landed_at = w.latest.landed_at
"""
