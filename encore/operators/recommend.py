"""Explicit-feedback matrix factorisation with MLlib's ALS.

MLlib fits the factors with blocked, shuffled least squares and scores pairs by
joining both factor tables.  Lists for all users are found among the songs with
the longest factors, a bounded number that goes through the driver; nothing
else does.  The model is fitted once and can be saved and reloaded, so scoring
and recommendation jobs reuse it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from encore.plans.common import materialize
from encore.sources.layout import spread

# Settings of the play recommender: rank 10, 5 iterations, regularisation 0.01.
DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 5
DEFAULT_REG_PARAM = 0.01
DEFAULT_SEED = 42
# User and item blocks.  The learned factors depend on them, so the number
# is the same on every cluster.
DEFAULT_BLOCKS = 10
# Songs with the longest factors, which every task holds: the best songs of nearly all users are among them.
LONGEST_SONGS = 50_000


def fit_als(
    train: DataFrame,
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG_PARAM,
    seed: int = DEFAULT_SEED,
    num_blocks: int = DEFAULT_BLOCKS,
) -> ALSModel | None:
    """Fit explicit ALS on (user_id, song_id, rating); factors may be negative.

    Without any row there is no model: the result is None, which the functions
    below take as a model that knows no user and no song.

    ``num_blocks`` sets the user and item blocks, and so how many tasks solve a
    half-iteration; give a large cluster more.  Factor traffic between blocks
    grows with the square of their number.
    """
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        userCol="user_id",
        itemCol="song_id",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="nan",
    )
    als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    data = train.select(
        F.col("user_id").cast("int"), F.col("song_id").cast("int"), F.col("rating").cast("float")
    )
    return None if data.isEmpty() else als.fit(data)


def fit_or_load_als(train: DataFrame, model_path: str | None = None, **params) -> ALSModel | None:
    """Load the model saved at ``model_path`` if there is one, else fit it and save it there."""
    if model_path is not None and _saved_model_exists(train.sparkSession, model_path):
        return ALSModel.load(model_path)
    model = fit_als(train, **params)
    if model_path is not None and model is not None:
        model.write().overwrite().save(model_path)
    return model


def _saved_model_exists(spark, model_path: str) -> bool:
    try:
        spark.read.text(model_path.rstrip("/") + "/metadata").limit(1).collect()
    except AnalysisException:
        return False
    return True


def factor_table(model: ALSModel | None) -> DataFrame:
    """User and song factors as (kind, id, features)."""
    if model is None:
        return SparkSession.active().createDataFrame([], "kind STRING, id INT, features ARRAY<FLOAT>")
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int"), "features")
    songs = model.itemFactors.select(F.lit("song").alias("kind"), F.col("id").cast("int"), "features")
    return users.unionByName(songs).select(
        "kind", "id", F.col("features").cast("array<float>").alias("features")
    )


def predict_ratings(model: ALSModel | None, pairs: DataFrame, cold_start: str = "nan") -> DataFrame:
    """Adds ``prediction``, the factor dot product (not clipped).

    ``cold_start="nan"`` gives NaN when the user or song has no factors;
    ``"drop"`` removes such rows instead.  The model itself is not changed.
    """
    if cold_start not in ("nan", "drop"):
        raise ValueError("cold_start must be 'nan' or 'drop'")
    if model is None:
        return pairs.where(F.lit(cold_start == "nan")).withColumn("prediction", F.lit(float("nan")).cast("float"))
    scorer = model.copy()
    scorer.setColdStartStrategy(cold_start)
    return scorer.transform(pairs)


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: root-mean-square error in double, NULL when there are no rows."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def recommend_for_users(model: ALSModel | None, users: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` songs for each requested user known to the model, as flat ranked rows.

    Songs the user already rated are included; unknown users give no rows.
    """
    if model is None:
        return _no_recommendations()
    recs = model.recommendForUserSubset(users.select(F.col("user_id").cast("int")), k)
    return _flatten(recs)


def recommend_for_all_users(model: ALSModel | None, k: int = 10) -> DataFrame:
    """Top ``k`` songs for every user with factors, as flat ranked rows.

    A score is at most the length of the user's factors times that of the
    song's.  So the songs are tried from the longest factors down, until no
    other can reach the user's ``k`` best.  Users for whom the LONGEST_SONGS
    don't settle this are scored against every song.
    """
    if model is None:
        return _no_recommendations()
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    songs = model.itemFactors.select("id", "features", F.sqrt(length).alias("length"))
    longest = songs.orderBy(F.desc("length"), "id").limit(LONGEST_SONGS + 1).toPandas()
    found = spread(model.userFactors.select("id", "features"), ["id"]).mapInArrow(
        _best_of_longest(longest, k), "user_id INT, rank INT, song_id INT, score FLOAT"
    )
    found = materialize(found, "recommended-songs")
    unsettled = found.where("rank IS NULL").select("user_id")
    lists = found.where("rank IS NOT NULL")
    return lists if unsettled.isEmpty() else lists.unionByName(recommend_for_users(model, unsettled, k))


def _best_of_longest(longest, k: int, songs: int = 1000, users: int = 250) -> Callable:
    """Ranked rows of the users whose best songs are among the ``longest``; one without a rank for each other user.

    ``longest`` has one song more than is tried if there are others.
    """
    ids = longest["id"].to_numpy(dtype=np.int32)[:LONGEST_SONGS]
    factors = np.array(longest["features"].tolist(), dtype=np.float32)[:LONGEST_SONGS].T.copy()
    # A little more than the length, as scores are rounded.
    reach = longest["length"].to_numpy() * 1.00001

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), users):
                part = batch.slice(begin, users)
                own = part["features"].flatten().to_numpy().reshape(len(part), -1)
                length = np.sqrt((own.astype(np.float64) ** 2).sum(axis=1))
                scores = np.full((len(part), k), -np.inf, dtype=np.float32)
                names = np.zeros((len(part), k), dtype=np.int32)
                left = np.arange(len(part))
                for first in range(0, len(ids), songs):
                    block = factors[:, first : first + songs]
                    new = np.zeros((len(left), block.shape[1]), dtype=np.float32)
                    for user, song in zip(own[left].T, block):
                        new += user[:, None] * song
                    new = np.hstack([scores[left], new])
                    named = np.hstack([names[left], np.broadcast_to(ids[first : first + songs], (len(left), block.shape[1]))])
                    top = np.argpartition(-new, k - 1, axis=1)[:, :k]
                    scores[left], names[left] = np.take_along_axis(new, top, 1), np.take_along_axis(named, top, 1)
                    after = first + block.shape[1]
                    if after == len(reach):
                        left = left[:0]
                    else:
                        left = left[~(scores[left].min(axis=1) >= length[left] * reach[after])]
                    if not len(left):
                        break
                settled = np.setdiff1d(np.arange(len(part)), left)
                order = np.argsort(-scores[settled], axis=1, kind="stable")[:, : min(k, len(ids))]
                ranks = np.tile(np.arange(1, order.shape[1] + 1, dtype=np.int32), len(settled))
                user_ids, none = part["id"].to_numpy(), [None] * len(left)
                columns = {
                    "user_id": np.concatenate([np.repeat(user_ids[settled], order.shape[1]), user_ids[left]]),
                    "rank": pa.array([*ranks.tolist(), *none], pa.int32()),
                    "song_id": pa.array([*np.take_along_axis(names[settled], order, 1).ravel().tolist(), *none], pa.int32()),
                    "score": pa.array([*np.take_along_axis(scores[settled], order, 1).ravel().tolist(), *none], pa.float32()),
                }
                yield pa.record_batch(columns)

    return best


def _no_recommendations() -> DataFrame:
    return SparkSession.active().createDataFrame([], "user_id INT, rank INT, song_id INT, score FLOAT")


def _flatten(recs: DataFrame) -> DataFrame:
    return recs.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.posexplode("recommendations").alias("pos", "rec"),
    ).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.song_id").cast("int").alias("song_id"),
        F.col("rec.rating").cast("float").alias("score"),
    )


def song_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows predicted by the song's mean training rating, else the overall training mean.

    Adds ``prediction`` and ``fallback`` (true when the overall mean was used).
    The overall mean is a scalar subquery.  Per-song means are written before
    they are joined, so that the rows of a very popular song can be split.
    """
    overall = train.agg(F.avg(F.col("rating").cast("double"))).scalar()
    song_means = train.groupBy("song_id").agg(F.avg(F.col("rating").cast("double")).alias("song_mean"))
    scored = test.join(materialize(song_means, "song-means"), "song_id", "left")
    return scored.withColumns(
        {
            "prediction": F.coalesce(F.col("song_mean"), overall),
            "fallback": F.col("song_mean").isNull(),
        }
    )


def most_rated_songs(train: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs with the most ratings, the smaller id first where they are equal: song_id."""
    counts = train.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.desc("plays"), "song_id").limit(k).select("song_id")


def list_hits(train: DataFrame, test: DataFrame, recommended: DataFrame, k: int = 10) -> DataFrame:
    """Per user on both sides, how many held-out songs two lists contain.

    Columns: user_id, test_songs, model_hits (in the user's own list, given as
    user_id and song_id) and popular_hits (in the ``k`` most rated songs).
    """
    known = materialize(train.select("user_id").distinct(), "training-users")
    pairs = test.select("user_id", "song_id").distinct().join(known, "user_id", "left_semi")
    own = recommended.select("user_id", "song_id", F.lit(1).alias("own"))
    popular = F.broadcast(most_rated_songs(train, k).withColumn("popular", F.lit(1)))
    marked = pairs.join(own, ["user_id", "song_id"], "left").join(popular, "song_id", "left")
    return marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("test_songs"), F.count("own").alias("model_hits"), F.count("popular").alias("popular_hits")
    )
