"""Weekly charts: history over calendar weeks, and corrections by late and resent files."""

import datetime

from conftest import lines_df
from encore.plans.charts import publish_charts, read_charts

MONDAYS = [datetime.date(2026, 8, 31) + datetime.timedelta(weeks=n) for n in range(4)]


def landed(spark, date, songs, name="a.csv", landed_at="2026-09-30 01:00:00"):
    return lines_df(spark, [f"1,{song}" for song in songs], f"landing/plays/dt={date}/{name}", landed_at)


def charts(spark, folder):
    return {(r.week_start, r.rank): tuple(r)[2:] for r in read_charts(spark, folder).collect()}


def test_history_and_corrections(spark, scratch):
    # Sunday and Monday belong to different weeks; nothing lands for the third week.
    publish_charts(landed(spark, "2026-09-06", [7, 7, 8, 9]), scratch, size=2)
    publish_charts(landed(spark, "2026-09-07", [8, 8, 7]).unionByName(landed(spark, "2026-09-21", [7])), scratch, size=2)
    assert charts(spark, scratch) == {
        (MONDAYS[0], 1): (7, 2, None, 1, 1),
        (MONDAYS[0], 2): (8, 1, None, 2, 1),
        (MONDAYS[1], 1): (8, 2, 2, 1, 2),
        (MONDAYS[1], 2): (7, 1, 1, 1, 2),
        (MONDAYS[3], 1): (7, 1, None, 1, 3),
    }
    # A resent file replaces the first week's plays, and so the history after it; files without a date count nowhere.
    resent = landed(spark, "2026-09-06", [9], "a-resend.csv", "2026-10-02 01:00:00")
    late = resent.unionByName(lines_df(spark, ["1,7"], "landing/plays/undated.csv"))
    for _ in range(2):
        publish_charts(late, scratch, size=2)
        assert charts(spark, scratch) == {
            (MONDAYS[0], 1): (9, 1, None, 1, 1),
            (MONDAYS[1], 1): (8, 2, None, 1, 1),
            (MONDAYS[1], 2): (7, 1, None, 2, 1),
            (MONDAYS[3], 1): (7, 1, None, 1, 2),
        }


def test_a_week_without_clean_lines_leaves_the_charts(spark, scratch):
    publish_charts(landed(spark, "2026-09-06", [7]), scratch)
    publish_charts(landed(spark, "2026-09-06", ["x"], "a-resend.csv", "2026-10-02 01:00:00"), scratch)
    assert charts(spark, scratch) == {}
