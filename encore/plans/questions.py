"""The five play-log questions run in order over one play log.

Q1 counts lines and typed rows, Q2 and Q3 find the best-average user (Q3
with the smallest-id tie-break), Q5 fits the recommender, reports its
hold-out RMSE and recommends ten songs to five users, and Q6 lists the most
played songs.  The answers come back as one small table of
(question, item, answer) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import ratings
from encore.operators import recommend as rec
from encore.plans.common import materialize, table_path
from encore.plans.recommend import fitted_model
from encore.sources import plays as src

ANSWER_COLUMNS = ["question", "item", "answer"]


def _answers(df: DataFrame, question: str, item, answer) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        item.cast("int").alias("item"),
        answer.cast("string").alias("answer"),
    )


def plays_questions(lines: DataFrame, seed: int = 42) -> DataFrame:
    """Answers of Q1, Q2, Q3, Q5 and Q6 for the given landed lines."""
    q1 = lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("value") != "", 1)).alias("rows")
    )
    parsed = src.parse_rating_lines(lines)
    avgs = ratings.user_avg_rating(ratings.active_users(ratings.user_rating_totals(parsed)))
    typed = src.typed_plays(lines)
    # The split is written once, so the fit and the scoring read it instead
    # of parsing and hashing the log twice.
    sides = materialize(
        ratings.rating_split_assignment(src.typed_plays(lines, packed=True), seed).select(
            "user_id", "song_id", "rating", "side"
        ),
        "question_split",
    )
    train, test = sides.where(F.col("side") == "train"), sides.where(F.col("side") == "test")
    model = fitted_model(train)
    scored = rec.predict_ratings(model, test, cold_start="drop")
    users = ratings.pick_users(ratings.distinct_rated_users(sides))
    recs = rec.recommend_for_users(model, users)
    counts = ratings.song_play_counts(typed)
    parts = [
        _answers(q1, "Q1 lines", F.lit(None), F.col("lines")),
        _answers(q1, "Q1 rows", F.lit(None), F.col("rows")),
        _answers(ratings.top_user(avgs), "Q2", F.col("user_id"), F.col("avg_rating")),
        _answers(ratings.top_user_min_id(avgs), "Q3", F.col("user_id"), F.col("avg_rating")),
        _answers(rec.rmse(scored), "Q5 rmse", F.lit(None), F.col("rmse")),
        _answers(
            recs,
            "Q5 recommendations",
            F.col("user_id"),
            F.concat_ws(" ", F.col("rank").cast("string"), F.col("song_id").cast("string"), F.col("score").cast("string")),
        ),
        _answers(ratings.most_played_songs(counts), "Q6", F.col("song_id"), F.col("play_count")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def plays_questions_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five questions over the play log of a tables folder."""
    lines = src.read_play_lines(spark, table_path(tables_dir, "play_lines"), heavy=True)
    return plays_questions(lines)
