"""The recommender on planted low-rank ratings, and the laws of its outputs."""

import math

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.operators import ratings
from encore.operators import recommend as rec


@pytest.fixture(scope="module")
def planted(spark):
    # Every pair of users 0..199 and songs 0..49 with a rank-2 rating from 1 to 5.
    rows = [(f"f{u}", s, u, s, 1 + (u % 3) * (s % 3)) for u in range(200) for s in range(50)]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, user_id INT, song_id INT, rating INT")
    sides = ratings.rating_split_assignment(df)
    train = sides.where("side = 'train'")
    test = sides.where("side = 'test'")
    return train, test, rec.fit_als(train)


def test_holdout_error_on_planted_ratings(planted):
    train, test, model = planted
    scored = rec.predict_ratings(model, test, cold_start="drop")
    assert scored.count() == test.count()
    error = rec.rmse(scored).first()["rmse"]
    assert error < 0.1


def test_prediction_is_the_factor_dot_product(planted):
    train, _, model = planted
    factors = rec.factor_table(model)
    users = factors.where("kind = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    songs = factors.where("kind = 'song'").select(F.col("id").alias("song_id"), F.col("features").alias("s"))
    scored = rec.predict_ratings(model, train.limit(200)).join(users, "user_id").join(songs, "song_id")
    for r in scored.collect():
        dot = sum(a * b for a, b in zip(r["u"], r["s"]))
        assert abs(dot - r["prediction"]) < 1e-3
        assert len(r["u"]) == 10 and all(math.isfinite(x) for x in r["u"])


def test_cold_start_nan_and_drop(planted, spark):
    _, _, model = planted
    pairs = spark.createDataFrame([(1, 1, 3), (1000, 1, 3), (1, 1000, 3)], "user_id INT, song_id INT, rating INT")
    nan = {(r["user_id"], r["song_id"]): r["prediction"] for r in rec.predict_ratings(model, pairs).collect()}
    assert math.isnan(nan[(1000, 1)]) and math.isnan(nan[(1, 1000)]) and not math.isnan(nan[(1, 1)])
    assert rec.predict_ratings(model, pairs, cold_start="drop").count() == 1
    assert rec.rmse(pairs.limit(0).withColumn("prediction", F.lit(1.0))).first()["rmse"] is None


def test_recommendation_laws(planted, spark):
    _, _, model = planted
    users = spark.createDataFrame([(0,), (1,), (5000,)], "user_id INT")
    recs = rec.recommend_for_users(model, users, 10).collect()
    assert {r["user_id"] for r in recs} == {0, 1}
    for user in (0, 1):
        mine = sorted((r["rank"], r["score"], r["song_id"]) for r in recs if r["user_id"] == user)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(a[1] >= b[1] for a, b in zip(mine, mine[1:]))
        assert len({m[2] for m in mine}) == 10


@pytest.mark.parametrize("tried", [12, 50_000])
def test_lists_for_all_users_equal_a_full_scan(planted, monkeypatch, tried):
    """Whether the songs with the longest factors settle a user's list or not."""
    model = planted[2]
    monkeypatch.setattr(rec, "LONGEST_SONGS", tried)
    mine, full = ({(r.user_id, r["rank"]): r for r in df.collect()} for df in (
        rec.recommend_for_all_users(model, 7), rec._flatten(model.recommendForAllUsers(7))
    ))
    assert mine.keys() == full.keys() and len(full) == 1400
    assert all(abs(mine[key].score - full[key].score) < 1e-5 for key in full)
    assert len({(r.user_id, r.song_id) for r in mine.values()}) == 1400


def test_users_are_not_scored_against_songs_out_of_reach():
    """Made-up factors: one song is so long that it alone is the best of user 1, but not of user 2."""
    songs = pd.DataFrame({"id": [5, 6, 7], "features": [[9.0, 0.0], [0.0, 1.0], [0.5, 0.5]], "length": [9.0, 1.0, 0.7]})
    users = pa.record_batch({"id": pa.array([1, 2], pa.int32()), "features": pa.array([[1.0, 0.0], [0.0, 1.0]], pa.list_(pa.float32()))})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rec, "LONGEST_SONGS", 1)
        found = [row for batch in rec._best_of_longest(songs, 1)([users]) for row in batch.to_pylist()]
    assert found == [
        {"user_id": 1, "rank": 1, "song_id": 5, "score": 9.0},
        {"user_id": 2, "rank": None, "song_id": None, "score": None},
    ]


def test_song_mean_baseline(spark):
    train = spark.createDataFrame([(1, 1, 4), (2, 1, 2), (1, 2, 5)], "user_id INT, song_id INT, rating INT")
    test = spark.createDataFrame([(3, 1, 3), (3, 9, 1)], "user_id INT, song_id INT, rating INT")
    got = {r["song_id"]: (r["prediction"], r["fallback"]) for r in rec.song_mean_baseline(train, test).collect()}
    assert got == {1: (3.0, False), 9: (11 / 3, True)}
