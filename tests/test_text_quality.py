"""Tokenising text lines, and the landed-file quality reports."""

from pyspark.sql import functions as F

from conftest import lines_df
from encore.operators import quality, text


def test_tokens_split_on_single_spaces_only(spark):
    rows = [("n.txt", 1, "wind  wind, Wind\twin"), ("n.txt", 2, " wind ｗｉnd"), ("n.txt", 3, "")]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")
    wi = {r["token"]: r["count"] for r in text.word_counts(lines, "wi").collect()}
    assert wi == {"wind": 2, "wind,": 1}
    freq = {r["token"]: (r["count"], r["lines"]) for r in text.word_frequencies(lines).collect()}
    assert freq["wind"] == (2, 2) and freq["Wind\twin"] == (1, 1) and "" not in freq


def test_resent_files_identical_and_changed(spark):
    a = lines_df(spark, ["1,2,3", "4,5"], "landing/plays/dt=2026-09-01/p-00001.csv", "2026-09-02 01:00:00")
    a2 = lines_df(spark, ["1,2,3", "4,5"], "landing/plays/dt=2026-09-01/p-00001-resend.csv", "2026-09-02 04:00:00")
    b = lines_df(spark, ["1,2,3"], "landing/plays/dt=2026-09-01/p-00002.csv", "2026-09-02 01:00:00")
    b2 = lines_df(spark, ["1,2,4"], "landing/plays/dt=2026-09-01/p-00002-resend.csv", "2026-09-02 02:30:00")
    c2 = lines_df(spark, ["1,2,4"], "landing/plays/dt=2026-09-01/p-00003-resend.csv", "2026-09-02 02:30:00")
    got = {r["resend_file"].split("/")[-1]: (r["original_present"], r["lines"], r["identical"], r["delay_hours"])
           for r in quality.resent_files(a.unionByName(a2).unionByName(b).unionByName(b2).unionByName(c2)).collect()}
    assert got == {
        "p-00001-resend.csv": (True, 2, True, 3.0),
        "p-00002-resend.csv": (True, 1, False, 1.5),
        "p-00003-resend.csv": (False, 1, False, None),
    }


def test_arrival_lag_and_line_classes(spark):
    lines = lines_df(spark, ["1,2,3", "1,2", "", "bad"], "landing/plays/dt=2026-09-01/p.csv", "2026-09-03 06:00:00")
    lag = quality.file_arrival_lag(lines).first()
    assert lag["lag_hours"] == 30.0 and lag["late"] and lag["lines"] == 4
    q = quality.line_quality_by_file(lines).first()
    assert (q["blank"], q["clean_rated"], q["clean_unrated"], q["rejected"]) == (1, 1, 1, 1)
    daily = quality.daily_plays_by_batch_date(lines).first()
    assert (daily["plays"], daily["rated_plays"], daily["late_plays"]) == (3, 1, 3)


def test_parser_disagreement(spark):
    lines = lines_df(spark, ["1,2,3", "1, 2, 3", "1,2,3,4", "1,2", "x,2,3"])
    got = {r["value"]: r["line_outcome"] for r in quality.parser_disagreement(lines).collect()}
    assert got == {"1, 2, 3": "parsed", "1,2,3,4": "skipped", "x,2,3": "error"}
    assert quality.parser_disagreement(lines.where(F.col("value") == "1,2")).count() == 0
