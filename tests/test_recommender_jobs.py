"""Recommender jobs over small play logs built by the test."""

import math

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from conftest import lines_df
from encore.operators import recommend as rec
from encore.plans import recommend


def log(spark, folder, values):
    lines_df(spark, values).write.parquet(f"{folder}/play_lines.parquet")
    return folder


@pytest.fixture(scope="module")
def plays(spark, tmp_path_factory):
    """40 users rate 25 songs; the rating follows from user and song."""
    values = [f"{u},{s},{1 + (u % 3) * (s % 3)}" for u in range(40) for s in range(25) if (u * s) % 5]
    return log(spark, str(tmp_path_factory.mktemp("plays")), [*values, "7,8", "", "x,1,2"])


def test_run_reports_one_split_and_one_model(spark, plays, scratch):
    run = recommend.recommender_run(spark, plays, scratch).first()
    train, test, model = recommend.saved_recommender(spark, scratch)
    assert (run.train_rows, run.test_rows) == (train.count(), test.count())
    scored = rec.predict_ratings(model, test, cold_start="drop")
    assert run.scored_rows == scored.count() and run.rmse == pytest.approx(rec.rmse(scored).first()[0])
    lists = {}
    for entry in run.recommendations:
        lists.setdefault(entry.user_id, []).append(entry)
    assert len(lists) == 5 and list(lists) == sorted(lists)
    for entries in lists.values():
        assert [e["rank"] for e in entries] == list(range(1, 11))
        assert all(a.score >= b.score for a, b in zip(entries, entries[1:])) and len({e.song_id for e in entries}) == 10


def test_jobs_share_a_model_until_the_lines_change(spark, plays, scratch):
    first = recommend.shared_recommender(spark, plays).model
    assert recommend.shared_recommender(spark, plays).model.uid == first.uid
    more = spark.read.parquet(f"{plays}/play_lines.parquet").withColumn("line_no", F.col("line_no") + 1)
    more.write.parquet(f"{scratch}/play_lines.parquet")
    assert recommend.shared_recommender(spark, scratch).model.uid != first.uid


def test_parameter_search_tests_only_the_chosen_setting(spark, plays, scratch):
    found = recommend.als_parameter_search(spark, plays, scratch, ranks=(5,), reg_params=(0.01, 1.0)).collect()
    best = min(found, key=lambda r: r.validation_rmse)
    assert [r for r in found if r.chosen] == [best] == [r for r in found if r.test_rmse is not None]
    stored = spark.read.parquet(f"{scratch}/plays")
    assert best.fit_rows == stored.where("bucket < 64").count()
    assert rec.fit_or_load_als(stored.limit(0), f"{scratch}/model").rank == best["rank"]


def test_hits_equal_a_plain_count(spark, plays, scratch):
    found = {r.user_id: r for r in recommend.recommendation_hit_rate(spark, plays, scratch).collect()}
    train, test, model = recommend.shared_recommender(spark, plays)
    rated = [(r.user_id, r.song_id) for r in train.collect()]
    songs = [song for _, song in rated]
    popular = sorted(set(songs), key=lambda s: (-songs.count(s), s))[:10]
    lists = {(r.user_id, r.song_id) for r in rec.recommend_for_all_users(model).collect()}
    held_out = {(r.user_id, r.song_id) for r in test.collect()}
    assert set(found) == {u for u, _ in held_out} & {u for u, _ in rated}
    for user, row in found.items():
        own = [s for u, s in held_out if u == user]
        assert row.test_songs == len(own)
        assert row.popular_hits == sum(s in popular for s in own)
        assert row.model_hits == sum((user, s) in lists for s in own)
    shares = spark.read.parquet(f"{scratch}/shares").first()
    assert shares.users == len(found) and 0 <= shares.model_share <= 1


def test_hits_need_no_scan_of_all_pairs(spark, plays, scratch, monkeypatch):
    for scan in ("recommendForAllUsers", "recommendForUserSubset"):
        monkeypatch.delattr(ALSModel, scan)
    assert recommend.recommendation_hit_rate(spark, plays, scratch).count() > 0


def test_logs_without_a_rating_have_no_model(spark, scratch):
    folder = log(spark, scratch, ["1,2", "", "a,b,c"])
    assert recommend.als_holdout_rmse(spark, folder).first()[:] == (0, 0, 0, None)
    run = recommend.recommender_run(spark, folder).first()
    assert run[:] == (0, 0, 0, None, [])
    for job in ("als_user_recommendations", "als_factors", "als_test_predictions", "als_recommend_all_users", "recommendation_hit_rate"):
        assert getattr(recommend, job)(spark, folder).count() == 0
    search = recommend.als_parameter_search(spark, folder).collect()
    assert [(r["rank"], r.reg_param) for r in search if r.chosen] == [(5, 0.01)] and len(search) == 6


def test_a_model_without_users_scores_nothing(spark):
    pairs = spark.createDataFrame([(1, 1, 3)], "user_id INT, song_id INT, rating INT")
    assert math.isnan(rec.predict_ratings(None, pairs).first()["prediction"])
    assert rec.predict_ratings(None, pairs, cold_start="drop").count() == 0
