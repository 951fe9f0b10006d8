"""Read text files into one row per physical line, with its 1-based line number.

Spark's line-oriented text source reads files in parallel splits but does
not number lines.  Each split is numbered locally and shifted by the lines
of the splits before it in the same file (``number_rows_in_files``), so line
numbers are exact while a large file is still read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.layout import number_rows_in_files


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    root: str | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """Lines of every file under ``path`` as (file_name, line_no, value, landed_at).

    ``file_name`` is the file's path, made relative to ``root`` when given;
    ``landed_at`` is the file's modification time.  Blank lines are kept as
    empty values; a final line break does not add an empty line.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_scan_id"),
        "value",
    )
    numbered = number_rows_in_files(lines, "line_no")
    name = F.col("_file")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.regexp_replace(name, r"^(file:)?/*" + _escape(prefix.lstrip("/")), "")
    return numbered.select(name.alias("file_name"), "line_no", "value", "landed_at")


def _escape(text: str) -> str:
    specials = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in text)
