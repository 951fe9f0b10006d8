"""Rating and play aggregates over the play log.

Every aggregate here is a ``groupBy`` whose partial (map-side) step runs
before the shuffle, so a hot user or song with a large share of all rows is
combined per task and only one row per key and task crosses the network.
Rankings use ``orderBy(...).limit(k)``, which Spark runs as a per-task top-k
(``TakeOrderedAndProject``) instead of a global sort; row numbers are only
attached to the k survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.parsing import md5_bucket
from encore.plans.common import materialize

PLAY_KEY = ["file_name", "line_no"]


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows of ``df`` (0 on empty input), kept lazy."""
    return df.agg(F.count(F.lit(1)).alias(name))


def user_rating_totals(parsed: DataFrame) -> DataFrame:
    """Sum (as BIGINT, so it cannot wrap) and count of ratings per user."""
    return parsed.groupBy("user_id").agg(
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"),
        F.count("rating").alias("rating_count"),
    )


def active_users(totals: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Users with at least ``min_ratings`` ratings (unrated plays never count)."""
    return totals.where(F.col("rating_count") >= min_ratings)


def user_avg_rating(totals: DataFrame) -> DataFrame:
    """Adds the unrounded mean rating, computed in double division."""
    return totals.withColumn(
        "avg_rating", F.col("rating_sum").cast("double") / F.col("rating_count").cast("double")
    )


def top_user(avgs: DataFrame) -> DataFrame:
    """One user with the highest average; on a tie any of the tied users."""
    return avgs.orderBy(F.desc("avg_rating")).limit(1).select("user_id", "avg_rating")


def top_user_min_id(avgs: DataFrame) -> DataFrame:
    """The user with the highest average; the smallest id wins an exact tie."""
    return avgs.orderBy(F.desc("avg_rating"), F.asc("user_id")).limit(1).select(
        "user_id", "avg_rating"
    )


def ranked(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n.

    The limit runs first as a per-task top-k, so the numbering window only
    ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_users_by_average(avgs: DataFrame, n: int = 10) -> DataFrame:
    """Leaderboard of the ``n`` best averages; ties broken by the smaller user id."""
    order = [F.desc("avg_rating"), F.asc("user_id")]
    return ranked(avgs, order, n).select("rank", "user_id", "rating_count", "avg_rating")


def song_play_counts(typed: DataFrame) -> DataFrame:
    """Rows per song value, rated or not; a NULL song is one group."""
    return typed.groupBy("song_id").agg(F.count(F.lit(1)).alias("play_count"))


def max_play_count(counts: DataFrame) -> DataFrame:
    """One row with the greatest play count, NULL when there are no songs."""
    return counts.agg(F.max("play_count").alias("max_play_count"))


def most_played_songs(counts: DataFrame) -> DataFrame:
    """Every song whose count equals the maximum (all ties kept).

    The maximum is a scalar subquery over the same counts, so the counting
    exchange is planned once and reused.
    """
    top = counts.agg(F.max("play_count")).scalar()
    return counts.where(F.col("play_count") == top).select("song_id", "play_count")


def rated_plays(typed: DataFrame) -> DataFrame:
    """Typed plays that carry a rating; user or song may still be NULL."""
    return typed.where(F.col("rating").isNotNull())


def drop_unrated(typed: DataFrame) -> DataFrame:
    """Alias of :func:`rated_plays` under the name used in pipelines."""
    return rated_plays(typed)


def distinct_rated_users(typed: DataFrame) -> DataFrame:
    """Users with at least one rated play (NULL included once if present)."""
    return rated_plays(typed).select("user_id").distinct()


def pick_users(users: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest user ids."""
    return users.where(F.col("user_id").isNotNull()).orderBy("user_id").limit(n)


def rating_distribution(typed: DataFrame) -> DataFrame:
    """Rows per rating value; NULL ratings form one group."""
    return typed.groupBy("rating").agg(F.count(F.lit(1)).alias("plays"))


def _pair_totals(typed: DataFrame, key: str, other: str) -> DataFrame:
    """Per (key, other) pair: rows, rated rows and rating sum (first level of a distinct count).

    Counting distinct values in two levels - by pair, then by key - shuffles
    at most one row per pair and task, spreads a hot key over its pairs in
    the first shuffle, and avoids the row duplication of a mixed
    distinct/non-distinct aggregate.
    """
    return typed.groupBy(key, other).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("n_rated"),
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"),
    )


def user_activity_summary(typed: DataFrame) -> DataFrame:
    """Per user: plays, rated plays, distinct songs and mean rating."""
    pairs = _pair_totals(typed.where(F.col("user_id").isNotNull()), "user_id", "song_id")
    return pairs.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.sum("n_rated").cast("bigint").alias("rated_plays"),
        F.count("song_id").alias("distinct_songs"),
        (F.sum("rating_sum").cast("double") / F.sum("n_rated").cast("double")).alias("avg_rating"),
    )


def song_rating_summary(typed: DataFrame) -> DataFrame:
    """Per song: plays, rated plays, mean rating and distinct listeners."""
    pairs = _pair_totals(typed.where(F.col("song_id").isNotNull()), "song_id", "user_id")
    return pairs.groupBy("song_id").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.sum("n_rated").cast("bigint").alias("rated_plays"),
        (F.sum("rating_sum").cast("double") / F.sum("n_rated").cast("double")).alias("avg_rating"),
        F.count("user_id").alias("listeners"),
    )


def top_users_by_plays(typed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` heaviest users by rows and their share of all rows with a user."""
    with_user = typed.where(F.col("user_id").isNotNull())
    per_user = with_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    # The total is summed from the per-user counts, so the scan and its
    # exchange are shared with the ranking instead of read a second time.
    total = per_user.agg(F.sum("plays")).scalar()
    order = [F.desc("plays"), F.asc("user_id")]
    return ranked(per_user, order, n).select(
        "rank",
        "user_id",
        "plays",
        (F.col("plays").cast("double") / total.cast("double")).alias("share"),
    )


def rating_split_assignment(typed: DataFrame, seed: int = 42, train_share: int = 80) -> DataFrame:
    """Rated plays with user and song, each given an md5 ``bucket`` and a ``side``.

    The bucket depends only on (seed, user, song), so repeats of a pair land
    on the same side and the split does not depend on partitioning.
    """
    rows = rated_plays(typed).where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    bucket = md5_bucket(seed, "user_id", "song_id")
    return rows.withColumn("bucket", bucket).withColumn(
        "side", F.when(F.col("bucket") < train_share, "train").otherwise("test")
    )


def train_test_split(typed: DataFrame, seed: int = 42, train_share: int = 80) -> list[DataFrame]:
    """[train, test] parts of the keyed split: disjoint and together complete."""
    sides = rating_split_assignment(typed, seed, train_share)
    return [sides.where(F.col("side") == "train"), sides.where(F.col("side") == "test")]


def repeated_pair_ratings(pairs: DataFrame) -> DataFrame:
    """(user, song) pairs rated at least twice, with how consistently."""
    return (
        pairs.groupBy("user_id", "song_id")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.countDistinct("rating").alias("distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("ratings") >= 2)
    )


def cold_start_drop(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose user and whose song each occur somewhere in train.

    Two left-semi joins against the distinct training users and songs, which
    are written first: Spark then broadcasts them if their real size allows it,
    and else can split the partition of a user or song with very many rows.
    """
    users = materialize(train.select("user_id").distinct(), "training-users")
    songs = materialize(train.select("song_id").distinct(), "training-songs")
    return test.join(users, "user_id", "left_semi").join(songs, "song_id", "left_semi")
