"""Free-text note files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.layout import spread

TEXT_LINES_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines stored as a table (file_name, line_no, value), spread if it has few splits."""
    return spread(spark.read.schema(TEXT_LINES_SCHEMA).parquet(path), ["file_name", "line_no"])
