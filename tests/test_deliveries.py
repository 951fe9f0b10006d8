"""Delivery upserts: later copies replace earlier ones, batch after batch."""

from conftest import lines_df
from encore.plans.deliveries import merge_by_arrival, merge_deliveries, read_delivery_table
from encore.plans.quality import latest_deliveries

A = "landing/plays/dt=2026-09-01/plays-w000-00001.csv"
A2 = "landing/plays/dt=2026-09-01/plays-w000-00001-resend.csv"
B = "landing/plays/dt=2026-09-01/plays-w000-00002.csv"
C = "landing/plays/dt=2026-09-05/plays-w000-00003.csv"


def test_merges_batch_by_batch_like_the_batch_result(spark, scratch):
    table = f"{scratch}/plays"
    waves = [
        lines_df(spark, ["1,2,3", "1,2", "junk"], A, "2026-09-02 01:00:00").unionByName(
            lines_df(spark, ["5,6,1"], B, "2026-09-02 01:00:00")
        ),
        lines_df(spark, ["7,8,2"], C, "2026-09-06 01:00:00"),
        # The resend differs from its original: one line changed, one dropped.
        lines_df(spark, ["1,2,4"], A2, "2026-09-03 09:00:00"),
        # An old copy of B landing late must not replace the newer stored one.
        lines_df(spark, ["9,9,9"], B.replace(".csv", "-resend.csv"), "2026-09-01 23:00:00"),
    ]
    everything = None
    for wave in waves:
        merge_deliveries(wave, table)
        everything = wave if everything is None else everything.unionByName(wave)
    got = sorted(tuple(r) for r in read_delivery_table(spark, table).collect())
    want = sorted(
        tuple(r)
        for r in latest_deliveries(everything)
        .select("delivery", "line_no", "file_name", "user_id", "song_id", "rating")
        .collect()
    )
    assert got == want
    assert {r[2] for r in got} == {A2, B, C}


def test_delivery_merge_stream_survives_restarts(spark, scratch):
    from encore.streaming.plays import delivery_merge_stream, landed_play_stream

    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/plays", f"{scratch}/ckpt"
    waves = [
        lines_df(spark, ["1,2,3", "4,5"], A, "2026-09-02 01:00:00"),
        lines_df(spark, ["1,2,4"], A2, "2026-09-03 09:00:00"),
    ]
    for wave in waves:
        wave.coalesce(1).write.mode("append").parquet(landing)
        delivery_merge_stream(landed_play_stream(spark, landing, 1), table, ckpt)
    delivery_merge_stream(landed_play_stream(spark, landing, 1), table, ckpt)
    got = sorted((r["file_name"], r["line_no"], r["rating"]) for r in read_delivery_table(spark, table).collect())
    assert got == [(A2, 1, 4)]


def test_replaying_a_merge_changes_nothing(spark, scratch):
    table = f"{scratch}/plays"
    first = lines_df(spark, ["1,2,3", "4,5"], A, "2026-09-02 01:00:00").unionByName(
        lines_df(spark, ["7,8,2"], C, "2026-09-06 01:00:00")
    )
    resend = lines_df(spark, ["1,2,4"], A2, "2026-09-03 09:00:00")
    merge_deliveries(first, table)
    merge_deliveries(resend, table)
    before = sorted(tuple(r) for r in read_delivery_table(spark, table).collect())
    merge_deliveries(resend, table)
    merge_deliveries(first, table)
    after = sorted(tuple(r) for r in read_delivery_table(spark, table).collect())
    assert after == before
    assert {r[2] for r in after} == {A2, C}


def _file(spark, name, values, landed_at):
    return lines_df(spark, values, f"landing/plays/{name}", landed_at)


def _ratings(spark, table):
    return sorted((r["file_name"].split("/")[-1], r["rating"]) for r in read_delivery_table(spark, table).collect())


def test_copy_without_clean_lines_still_replaces(spark, scratch):
    table = f"{scratch}/table"
    merge_deliveries(_file(spark, "dt=2026-09-01/a.csv", ["1,2,3"], "2026-09-02 01:00:00"), table)
    merge_deliveries(_file(spark, "dt=2026-09-01/a-resend.csv", ["broken"], "2026-09-04 01:00:00"), table)
    assert _ratings(spark, table) == []
    # An older copy that arrives afterwards doesn't come back.
    merge_deliveries(_file(spark, "dt=2026-09-01/a.csv", ["1,2,4"], "2026-09-03 01:00:00"), table)
    assert _ratings(spark, table) == []


def test_undated_files_survive_later_merges(spark, scratch):
    table = f"{scratch}/table"
    merge_deliveries(_file(spark, "old.csv", ["1,2,3"], "2026-09-02 01:00:00"), table)
    new = _file(spark, "new.csv", ["1,2,4"], "2026-09-03 01:00:00")
    merge_deliveries(new.unionByName(_file(spark, "dt=2026-09-01/b.csv", ["1,2,5"], "2026-09-03 01:00:00")), table)
    assert _ratings(spark, table) == [("b.csv", 5), ("new.csv", 4), ("old.csv", 3)]


def test_one_name_landing_twice_in_a_merge_counts_once(spark, scratch):
    first = _file(spark, "dt=2026-09-01/a.csv", ["1,2,3", "1,2,4"], "2026-09-02 01:00:00")
    both = first.unionByName(_file(spark, "dt=2026-09-01/a.csv", ["1,2,5"], "2026-09-03 01:00:00"))
    merge_deliveries(both, f"{scratch}/table")
    assert _ratings(spark, f"{scratch}/table") == [("a.csv", 5)]
    assert [r["rating"] for r in latest_deliveries(both).collect()] == [5]


def test_merging_by_day_of_arrival_equals_one_merge(spark, scratch):
    landed = _file(spark, "dt=2026-09-01/a.csv", ["1,2,3"], "2026-09-02 23:59:59")
    for name, value, at in [("a-resend.csv", "1,2,4", "2026-09-03 00:00:00"), ("b.csv", "bad", "2026-09-05 00:00:00")]:
        landed = landed.unionByName(_file(spark, f"dt=2026-09-01/{name}", [value], at))
    merge_by_arrival(landed, f"{scratch}/table", f"{scratch}/landed")
    assert _ratings(spark, f"{scratch}/table") == [("a-resend.csv", 4)]
    assert spark.read.parquet(f"{scratch}/landed").select("day").distinct().count() == 3
    merge_by_arrival(landed.limit(0), f"{scratch}/empty", f"{scratch}/none-landed")
    assert read_delivery_table(spark, f"{scratch}/empty").count() == 0
