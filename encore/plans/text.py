"""Token counts over the free-text note files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import text
from encore.plans.common import conform, table_path
from encore.sources.text import read_text_lines


def word_counts_wi(spark: SparkSession, tables_dir: str, prefix: str = "wi") -> DataFrame:
    """Occurrences of each token starting with 'wi' (split on single spaces)."""
    lines = read_text_lines(spark, table_path(tables_dir, "text_lines"))
    return conform(text.word_counts(lines, prefix), "token STRING, count BIGINT")


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and line counts of every token."""
    lines = read_text_lines(spark, table_path(tables_dir, "text_lines"))
    return conform(text.word_frequencies(lines), "token STRING, count BIGINT, lines BIGINT")


# Equivalent SQL (DuckDB, over a ``text_lines`` view) for the jobs above.
WORD_COUNTS_WI_SQL = """
SELECT token, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM text_lines)
WHERE token <> '' AND starts_with(token, 'wi')
GROUP BY token
"""

WORD_FREQUENCIES_SQL = """
SELECT token, CAST(count(*) AS BIGINT) AS count, CAST(count(DISTINCT (file_name, line_no)) AS BIGINT) AS lines
FROM (SELECT file_name, line_no, unnest(string_split(value, ' ')) AS token FROM text_lines)
WHERE token <> ''
GROUP BY token
"""
