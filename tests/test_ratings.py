"""Ties, the ten-rating threshold, overflow and empty input for the play questions."""

from pyspark.sql import functions as F

from conftest import lines_df
from encore.operators import ratings
from encore.sources import plays as src


def tie_lines():
    # Users and their plays; each user's plays go to songs 101, 102, ... in order.
    plan = {7: [5] * 10, 3: [5] * 12, 1: [5] * 9 + [None] * 3, 2: [4] * 5 + [5] * 5}
    out = []
    for user, plays in plan.items():
        for i, rating in enumerate(plays):
            out.append(f"{user},{101 + i}" + ("" if rating is None else f",{rating}"))
    return out


def averages(lines):
    return ratings.user_avg_rating(ratings.active_users(ratings.user_rating_totals(src.parse_rating_lines(lines))))


def test_threshold_and_ties(spark):
    lines = lines_df(spark, tie_lines())
    assert lines.count() == 44
    avgs = {r["user_id"]: r["avg_rating"] for r in averages(lines).collect()}
    assert avgs == {7: 5.0, 3: 5.0, 2: 4.5}
    q2 = ratings.top_user(averages(lines)).first()
    assert q2["user_id"] in (3, 7) and q2["avg_rating"] == 5.0
    q3 = ratings.top_user_min_id(averages(lines)).first()
    assert (q3["user_id"], q3["avg_rating"]) == (3, 5.0)


def test_most_played_keeps_all_ties_and_counts_unrated_plays(spark):
    counts = ratings.song_play_counts(src.typed_plays(lines_df(spark, tie_lines())))
    top = sorted((r["song_id"], r["play_count"]) for r in ratings.most_played_songs(counts).collect())
    assert top == [(s, 4) for s in range(101, 111)]


def test_empty_input(spark):
    lines = lines_df(spark, ["x"]).where(F.lit(False))
    assert ratings.top_user_min_id(averages(lines)).count() == 0
    counts = ratings.song_play_counts(src.typed_plays(lines))
    assert ratings.most_played_songs(counts).count() == 0
    assert ratings.max_play_count(counts).first()["max_play_count"] is None


def test_rating_sums_do_not_wrap(spark):
    lines = lines_df(spark, [f"9,{i},2000000000" for i in range(10)])
    row = ratings.user_rating_totals(src.parse_rating_lines(lines)).first()
    assert row["rating_sum"] == 20_000_000_000 and row["rating_count"] == 10


def test_split_is_disjoint_complete_and_keeps_pairs_together(spark):
    values = [f"{u},{s},{(u + s) % 5 + 1}" for u in range(20) for s in range(15)] + ["1,1,5", "1,1,4"]
    typed = src.typed_plays(lines_df(spark, values))
    train, test = ratings.train_test_split(typed)
    assert train.count() + test.count() == len(values)
    assert train.join(test, ["file_name", "line_no"]).count() == 0
    sides = ratings.rating_split_assignment(typed).where("user_id = 1 AND song_id = 1")
    assert sides.select("side").distinct().count() == 1
    assert 0.6 < train.count() / len(values) < 0.95


def test_results_survive_repartitioning(spark):
    lines = lines_df(spark, tie_lines())
    a = sorted(averages(lines).collect())
    b = sorted(averages(lines.repartition(7)).collect())
    assert a == b


def test_top_users_by_plays_share(spark):
    values = ["1,1,1"] * 6 + ["2,1,1"] * 3 + ["3,1"] + [",1,1"]
    board = ratings.top_users_by_plays(src.typed_plays(lines_df(spark, values)), 2).orderBy("rank").collect()
    assert [(r["rank"], r["user_id"], r["plays"]) for r in board] == [(1, 1, 6), (2, 2, 3)]
    assert abs(board[0]["share"] - 0.6) < 1e-12
