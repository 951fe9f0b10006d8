"""Jobs without a fixed output, checked against their laws on the test tables."""

import math

import pytest
from pyspark.sql import functions as F

from encore.operators import ratings
from encore.plans import plays, recommend
from encore.sources import plays as src


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def typed(spark, folder):
    return src.typed_plays(src.read_play_lines(spark, f"{folder}/play_lines.parquet"))


def test_distinct_estimates_within_five_percent(spark, folder, typed):
    est = plays.approx_distinct_users(spark, folder).first()
    exact = typed.agg(F.countDistinct("user_id").alias("u"), F.countDistinct("song_id").alias("s")).first()
    assert abs(est["users"] - exact["u"]) <= 0.05 * exact["u"]
    assert abs(est["songs"] - exact["s"]) <= 0.05 * exact["s"]


def test_listener_estimates_per_song(spark, folder, typed):
    exact = (
        typed.where("user_id IS NOT NULL AND song_id IS NOT NULL")
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("p"), F.countDistinct("user_id").alias("l"))
    )
    joined = plays.approx_song_listeners(spark, folder).join(exact, "song_id", "full_outer").collect()
    for r in joined:
        assert r["plays"] == r["p"]
        assert abs(r["listeners"] - r["l"]) <= max(0.05 * r["l"], 2)


def test_quantile_ranks_within_one_percent(spark, folder, typed):
    counts = sorted(
        r["play_count"] for r in ratings.song_play_counts(typed).where("song_id IS NOT NULL").collect()
    )
    n = len(counts)
    row = plays.song_play_count_quantiles(spark, folder).first()
    assert row["songs"] == n and row["max_plays"] == counts[-1]
    for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_threshold(spark, folder, typed):
    with_song = typed.where("song_id IS NOT NULL")
    total = with_song.count()
    exact = {r["song_id"]: r["c"] for r in with_song.groupBy("song_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["song_id"]: r["est_plays"] for r in plays.heavy_hitter_songs(spark, folder).collect()}
    assert {s for s, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[s] >= 0.0009 * total and abs(got[s] - exact[s]) <= 0.0001 * total for s in got)


def test_als_outputs_obey_their_laws(spark, folder, scratch):
    factors = recommend.als_factors(spark, folder, out_dir=f"{scratch}/als")
    train, test = recommend.split_plays(spark, folder)
    users = {r["user_id"] for r in train.select("user_id").distinct().collect()}
    songs = {r["song_id"] for r in train.select("song_id").distinct().collect()}
    rows = factors.collect()
    assert {r["id"] for r in rows if r["kind"] == "user"} == users
    assert {r["id"] for r in rows if r["kind"] == "song"} == songs
    assert all(len(r["features"]) == 10 and all(math.isfinite(x) for x in r["features"]) for r in rows)

    model_path = f"{scratch}/als/model"
    predictions = recommend.als_test_predictions(spark, folder, model_path=model_path).collect()
    assert len(predictions) == test.count()
    for r in predictions:
        cold = r["user_id"] not in users or r["song_id"] not in songs
        assert math.isnan(r["prediction"]) == cold

    recs = recommend.als_recommend_all_users(spark, folder, out_dir=f"{scratch}/recs", model_path=model_path)
    per_user = {}
    for r in recs.collect():
        per_user.setdefault(r["user_id"], []).append((r["rank"], r["score"], r["song_id"]))
    assert set(per_user) == users
    for items in per_user.values():
        items.sort()
        assert [i[0] for i in items] == list(range(1, min(10, len(songs)) + 1))
        assert all(a[1] >= b[1] for a, b in zip(items, items[1:]))
        assert len({i[2] for i in items}) == len(items)

    holdout = recommend.als_holdout_rmse(spark, folder, model_path=model_path).first()
    assert holdout["train_rows"] == train.count() and holdout["test_rows"] == len(predictions)
    assert holdout["scored_rows"] == sum(1 for r in predictions if not math.isnan(r["prediction"]))
    assert holdout["rmse"] >= 0 and math.isfinite(holdout["rmse"])
