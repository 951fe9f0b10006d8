"""Command line: ``python -m encore.cli <play log path>`` runs the five play-log questions.

The path may be a parquet table of landed lines (file_name, line_no, value,
landed_at) or a folder or file of landed CSV text.  A missing or unreadable
path exits with status 1.
"""

from __future__ import annotations

import sys
import tempfile

USAGE = "usage: python -m encore.cli <play log path>"


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) < 1:
        print(USAGE, file=sys.stderr)
        return 1
    from pyspark.errors import AnalysisException
    from pyspark.sql import SparkSession

    from encore.plans.questions import plays_questions
    from encore.sources.lines import read_numbered_lines
    from encore.sources.plays import read_play_lines

    path = args[0]
    spark = SparkSession.builder.appName("encore-plays-questions").getOrCreate()
    context = spark.sparkContext
    if not context.getCheckpointDir() and context.master.startswith("local"):
        # One machine sees its own temporary folder; a cluster has to name a shared one.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="encore-"))
    try:
        if path.rstrip("/").endswith(".parquet"):
            lines = read_play_lines(spark, path)
        else:
            lines = read_numbered_lines(spark, path)
        answers = plays_questions(lines)
        for row in answers.toLocalIterator():
            item = "" if row["item"] is None else f" {row['item']}"
            print(f"{row['question']}{item}: {row['answer']}")
    except AnalysisException as err:
        print(f"cannot read {path}: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
