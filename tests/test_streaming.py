"""Stream jobs over files landed by the test, stopped and restarted between arrivals."""

from pyspark.sql import functions as F

from conftest import lines_df
from encore.operators import ratings
from encore.sources import plays as src
from encore.streaming import plays as stream


def land(spark, landing, name, values, landed_at):
    lines_df(spark, values, name, landed_at).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_and_running_counts_survive_restarts(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    waves = [
        ("landing/plays/dt=2026-09-01/a.csv", ["1,10,5", "1,10", "", "x,1,2", "2,11,3"], "2026-09-02 01:00:00"),
        ("landing/plays/dt=2026-09-01/b.csv", ["2,10,4", "2,10,4", "3,12,"], "2026-09-02 03:00:00"),
        ("landing/plays/dt=2026-08-20/c.csv", ["1,12,1", "userId,songid,rating"], "2026-09-03 01:00:00"),
    ]
    everything = None
    for name, values, at in waves:
        land(spark, landing, name, values, at)
        batch = lines_df(spark, values, name, at)
        everything = batch if everything is None else everything.unionByName(batch)
        for job, sub in ((stream.ingest_stream, "ingest"), (stream.song_count_stream, "songs")):
            job(stream.landed_play_stream(spark, landing, 1), f"{out}/{sub}", f"{ckpt}/{sub}")
        stream.user_totals_stream(stream.landed_play_stream(spark, landing, 1), f"{out}/users", f"{ckpt}/users", 1)
        if name.endswith("a.csv"):
            # A snapshot taken between arrivals must combine with the batches after it.
            stream.compact_song_counts(spark, f"{out}/songs")
    # A run with nothing new must not add or repeat anything.
    stream.ingest_stream(stream.landed_play_stream(spark, landing, 1), f"{out}/ingest", f"{ckpt}/ingest")

    clean = src.classify_play_lines(everything).where("clean").select("file_name", "line_no", "user_id", "song_id", "rating")
    got = stream.ingested_plays(spark, f"{out}/ingest").select(*clean.columns)
    assert sorted(got.collect()) == sorted(clean.collect())

    counts = ratings.song_play_counts(src.typed_plays(everything))
    assert sorted(stream.current_song_counts(spark, f"{out}/songs").collect(), key=str) == sorted(counts.collect(), key=str)
    stream.compact_song_counts(spark, f"{out}/songs")
    assert sorted(stream.current_song_counts(spark, f"{out}/songs").collect(), key=str) == sorted(counts.collect(), key=str)

    best = stream.current_best_user(spark, f"{out}/users").first()
    avgs = ratings.user_avg_rating(ratings.user_rating_totals(src.parse_rating_lines(everything)))
    assert best == ratings.top_user_min_id(avgs).first()
    assert everything.where(F.col("value") != "").count() == sum(r["play_count"] for r in counts.collect())
