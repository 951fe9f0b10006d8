"""Both readings of play lines on the dirty cases, and the ingest rules."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import lines_df
from encore.functions.parsing import md5_bucket
from encore.operators import ratings
from encore.sources import plays as src

# Made-up dirty lines, each with its typed-read (user, song, rating) and its hand-parser
# outcome: a (user, rating) pair, "skip" for lines it filters out, "error" for
# eligible lines that do not parse.
DIRTY = [
    ("1,10,5", (1, 10, 5), (1, 5)),
    ("1,11", (1, 11, None), "skip"),
    ("1,12,", (1, 12, None), "skip"),
    ("2, 13, 4", (2, None, None), (2, 4)),
    ("2,14,3,9", (2, 14, 3), "skip"),
    ("2,15,3,", (2, 15, 3), (2, 3)),
    ("3,abc,2", (3, None, 2), (3, 2)),
    ("3,16,x", (3, 16, None), "error"),
    ("3,17,4.5", (3, 17, None), "error"),
    ("3,18, ", (3, 18, None), "error"),
    ("", None, "skip"),
    (",19,1", (None, 19, 1), "error"),
    ("userId,songid,rating", (None, None, None), "error"),
    ('"4","20","2"', (4, 20, 2), "error"),
    ("+5,-6,+7", (5, -6, 7), (5, 7)),
    ("2147483648,1,1", (None, 1, 1), "error"),
    ("1,2,3|4,5,6", (1, 2, None), "skip"),
    ("\t7\t,8,\t9", (None, 8, None), (7, 9)),
    ("１２,3,4", (None, 3, 4), "error"),
]


def test_typed_read_matches_the_dirty_table(spark):
    lines = lines_df(spark, [v for v, _, _ in DIRTY])
    got = {r["line_no"]: (r["user_id"], r["song_id"], r["rating"]) for r in src.typed_plays(lines).collect()}
    for i, (_, typed, _) in enumerate(DIRTY, start=1):
        if typed is None:
            assert i not in got
        else:
            assert got[i] == typed, DIRTY[i - 1][0]


def test_hand_parser_matches_the_dirty_table(spark):
    lines = lines_df(spark, [v for v, _, _ in DIRTY])
    parsed = {r["line_no"]: (r["user_id"], r["rating"]) for r in src.parse_rating_lines(lines).collect()}
    bad = {r["line_no"] for r in src.unparsable_rating_lines(lines).collect()}
    kept = {r["line_no"] for r in src.rated_line_filter(lines).collect()}
    for i, (value, _, outcome) in enumerate(DIRTY, start=1):
        if outcome == "skip":
            assert i not in kept and i not in parsed and i not in bad, value
        elif outcome == "error":
            assert i in kept and i in bad and i not in parsed, value
        else:
            assert parsed[i] == outcome, value


def test_strict_hand_parser_fails_on_an_unparsable_line(spark):
    lines = lines_df(spark, ["1,2,3", "1,2,x"])
    with pytest.raises(PySparkException):
        src.parse_rating_lines(lines, on_error="fail").collect()
    assert src.parse_rating_lines(lines_df(spark, ["1,2,3"]), on_error="fail").count() == 1


def test_clean_lines_and_quarantine_cover_every_line(spark):
    values = ["1,2,3", "1,2", "1,2,", "1,2,3,", "", " 1,2", "1,2,3,4", '"1",2', "1,x", "userId,songid,rating",
              "99999999999,1", "-1,+2,-3", "1,2,3|4,5,6"]
    c = src.classify_play_lines(lines_df(spark, values)).orderBy("line_no").collect()
    clean = [r["value"] for r in c if r["clean"]]
    assert clean == ["1,2,3", "1,2", "1,2,", "-1,+2,-3"]
    assert all(r["reason"] is not None for r in c if not r["clean"])
    reasons = {r["value"]: r["reason"] for r in c}
    assert reasons[""] == "blank"
    assert reasons["userId,songid,rating"] == "header"
    assert reasons["99999999999,1"] == "out_of_range"
    assert reasons["1,2,3|4,5,6"] == "glued_records"
    rated = {r["value"]: r["rating"] for r in c if r["clean"]}
    assert rated == {"1,2,3": 3, "1,2": None, "1,2,": None, "-1,+2,-3": -3}


def test_md5_bucket_is_the_portable_expression(spark):
    df = spark.createDataFrame([(1, 2)], "user_id INT, song_id INT")
    expr = "CAST(conv(substr(md5(concat_ws(':', 42, user_id, song_id)), 1, 8), 16, 10) AS BIGINT) % 100"
    row = df.select(md5_bucket(42, "user_id", "song_id").alias("a"), F.expr(expr).alias("b")).first()
    assert row["a"] == row["b"] == 53


def test_packed_and_per_field_typed_reads_agree(spark, data_dir):
    lines = src.read_play_lines(spark, f"{data_dir}/odd/play_lines.parquet")
    cols = ["file_name", "line_no", "user_id", "song_id", "rating"]
    per_field = src.typed_plays(lines).select(*cols)
    packed = src.typed_plays(lines, packed=True).select(*cols)
    assert per_field.exceptAll(packed).count() == 0 and packed.exceptAll(per_field).count() == 0


def test_packed_read_splits_a_line_once_however_many_fields_are_filtered(spark, data_dir):
    lines = src.read_play_lines(spark, f"{data_dir}/odd/play_lines.parquet")
    sides = ratings.rating_split_assignment(src.typed_plays(lines, packed=True))
    plan = sides._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1


def test_trailing_line_break_is_not_part_of_a_number(spark):
    from pyspark.sql import functions as F

    from encore.functions.parsing import strict_int

    rows = spark.createDataFrame([("3",), ("3\r",), ("3\n",)], "v STRING")
    assert [r[0] for r in rows.select(strict_int(F.col("v"))).collect()] == [3, None, None]
