"""The play recommender: keyed train/test split, ALS fit, hold-out error,
scores, factor tables and top-10 lists.

A play log is split and fitted once: split and model are saved under a digest
of the log's lines in the shared folder, and every job over the same lines
reads them from there.  Other lines get a split and a model of their own.  A
job can also be given a ``model_path`` to load from or save to.  The training
rows are persisted around a fit, because ALS reads its input more than once.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import ratings
from encore.operators import recommend as rec
from encore.plans.common import conform, materialize, output_dir, shared_dir, table_path
from encore.sources import plays as src

RECOMMENDATION_COLUMNS = "user_id INT, rank INT, song_id INT, score FLOAT"


def split_plays(spark: SparkSession, tables_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train and test sides of the keyed split, read from one written table.

    The split rows are written once to the shared folder, so the fit, the
    scoring and the row counts read the small parsed table instead of
    parsing the landed lines again for each of them.
    """
    lines = src.read_play_lines(spark, table_path(tables_dir, "play_lines"), heavy=True)
    sides = ratings.rating_split_assignment(src.typed_plays(lines, packed=True), seed).select(
        "file_name", "line_no", "user_id", "song_id", "rating", "side"
    )
    sides = materialize(sides, "rating_split")
    return sides.where(F.col("side") == "train"), sides.where(F.col("side") == "test")


class Recommender(NamedTuple):
    """Both sides of a split and the model of its train side (None without plays)."""

    train: DataFrame
    test: DataFrame
    model: ALSModel | None


def fit_recommender(spark: SparkSession, tables_dir: str, folder: str) -> Recommender:
    """Write the split to '<folder>/split', fit on it, and load the model saved in '<folder>/model'."""
    lines = src.read_play_lines(spark, table_path(tables_dir, "play_lines"), heavy=True)
    sides = ratings.rating_split_assignment(src.typed_plays(lines, packed=True))
    columns = ["file_name", "line_no", "user_id", "song_id", "rating", "side"]
    sides.select(*columns).write.parquet(f"{folder}/split")
    fitted_model(_saved_split(spark, folder)[0], f"{folder}/model")
    return saved_recommender(spark, folder)


def _saved_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    schema = "file_name STRING, line_no BIGINT, user_id INT, song_id INT, rating INT, side STRING"
    sides = spark.read.schema(schema).parquet(f"{folder}/split")
    return sides.where(F.col("side") == "train"), sides.where(F.col("side") == "test")


def saved_recommender(spark: SparkSession, folder: str) -> Recommender:
    """The split and model that ``fit_recommender`` left in ``folder``."""
    train, test = _saved_split(spark, folder)
    return Recommender(train, test, None if train.isEmpty() else ALSModel.load(f"{folder}/model"))


def shared_recommender(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> Recommender:
    """The recommender of exactly these play lines: a saved one, else a new one that later jobs find."""
    if model_path is not None:
        train, test = split_plays(spark, tables_dir)
        return Recommender(train, test, fitted_model(train, model_path))
    lines = src.read_play_lines(spark, table_path(tables_dir, "play_lines"))
    digest = F.sum(F.xxhash64("file_name", "line_no", "value").cast("decimal(38,0)"))
    count, total = lines.agg(F.count(F.lit(1)), digest).first()
    job = f"recommender/lines-{count}-{total or 0}"
    try:  # the note is written last, so what it names is whole
        notes = spark.read.schema("folder STRING").parquet(f"{shared_dir(spark)}/encore-output/{job}/*/done")
        return saved_recommender(spark, notes.first()["folder"])
    except AnalysisException:
        folder = output_dir(spark, job)
        fitted = fit_recommender(spark, tables_dir, folder)
        spark.createDataFrame([(folder,)], "folder STRING").write.parquet(f"{folder}/done")
        return fitted


def fitted_model(train: DataFrame, model_path: str | None = None, **params) -> ALSModel | None:
    """Fit (or load) the model with the training rows persisted during the fit."""
    cached = train.select("user_id", "song_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return rec.fit_or_load_als(cached, model_path, **params)
    finally:
        cached.unpersist()


def als_holdout_rmse(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Q5: fit on the train side, drop cold test rows, report hold-out RMSE."""
    train, test, model = shared_recommender(spark, tables_dir, model_path)
    scored = rec.predict_ratings(model, test, cold_start="drop")
    summary = scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg((F.col("rating").cast("double") - F.col("prediction").cast("double")) ** 2)).alias("rmse"),
    )
    counts = train.agg(F.count(F.lit(1)).alias("train_rows")).scalar()
    tests = test.agg(F.count(F.lit(1)).alias("test_rows")).scalar()
    return conform(
        summary.select(counts.alias("train_rows"), tests.alias("test_rows"), "scored_rows", "rmse"),
        "train_rows BIGINT, test_rows BIGINT, scored_rows BIGINT, rmse DOUBLE",
    )


def als_user_recommendations(
    spark: SparkSession, tables_dir: str, n_users: int = 5, k: int = 10, model_path: str | None = None
) -> DataFrame:
    """Q5: top ten songs for the five smallest user ids among all rated plays."""
    train, test, model = shared_recommender(spark, tables_dir, model_path)
    users = ratings.pick_users(ratings.distinct_rated_users(train.unionByName(test)), n_users)
    return conform(rec.recommend_for_users(model, users, k), RECOMMENDATION_COLUMNS)


def als_factors(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the model under '<out>/model', write its factors to '<out>/factors' and return them."""
    target = output_dir(spark, "als_factors", out_dir)
    model = shared_recommender(spark, tables_dir).model
    if model is not None:
        model.write().overwrite().save(f"{target}/model")
    schema = "kind STRING, id INT, features ARRAY<FLOAT>"
    rec.factor_table(model).write.mode("overwrite").partitionBy("kind").parquet(f"{target}/factors")
    return conform(spark.read.schema(schema).parquet(f"{target}/factors"), schema)


def als_test_predictions(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every test play scored by the model; NaN where the user or song is unknown."""
    train, test, model = shared_recommender(spark, tables_dir, model_path)
    return conform(
        rec.predict_ratings(model, test, cold_start="nan"),
        "file_name STRING, line_no BIGINT, user_id INT, song_id INT, rating INT, prediction FLOAT",
    )


def als_recommend_all_users(
    spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Top ten songs for every training user; written as a table and returned."""
    target = output_dir(spark, "als_recommend_all_users", out_dir)
    model = shared_recommender(spark, tables_dir, model_path).model
    rec.recommend_for_all_users(model, k).write.mode("overwrite").parquet(f"{target}/recommendations")
    return conform(spark.read.parquet(f"{target}/recommendations"), RECOMMENDATION_COLUMNS)


def _score(model: ALSModel | None, plays: DataFrame) -> tuple[int, float | None]:
    """How many of ``plays`` the model can score, and its error on them (None for none)."""
    scored = rec.predict_ratings(model, plays, cold_start="drop")
    error = F.col("rating").cast("double") - F.col("prediction").cast("double")
    return tuple(scored.agg(F.count(F.lit(1)), F.sqrt(F.avg(error * error))).first())


def recommender_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_users: int = 5, k: int = 10
) -> DataFrame:
    """One run of the recommender: its hold-out error and the top songs of the first users, in one row.

    The split is written and the model fitted anew in the run's own folder;
    error and recommendations both come from the saved model.
    """
    target = output_dir(spark, "recommender_run", out_dir)
    train, test, model = fit_recommender(spark, tables_dir, target)
    users = ratings.pick_users(ratings.distinct_rated_users(train.unionByName(test)), n_users)
    # Bounded: k songs for each of n_users.
    entries = rec.recommend_for_users(model, users, k).agg(
        F.sort_array(F.collect_list(F.struct("user_id", "rank", "song_id", "score"))).alias("recommendations")
    )
    scored_rows, rmse = _score(model, test)
    counts = [F.lit(n).alias(name) for name, n in (("train_rows", train.count()), ("test_rows", test.count()))]
    result = entries.select(*counts, F.lit(scored_rows).alias("scored_rows"), F.lit(rmse).alias("rmse"), "recommendations")
    result = conform(
        result,
        "train_rows BIGINT, test_rows BIGINT, scored_rows BIGINT, rmse DOUBLE, "
        "recommendations ARRAY<STRUCT<user_id: INT, rank: INT, song_id: INT, score: FLOAT>>",
    )
    result.write.mode("overwrite").parquet(f"{target}/report")
    return spark.read.schema(result.schema).parquet(f"{target}/report")


def als_parameter_search(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ranks: tuple[int, ...] = (5, 10),
    reg_params: tuple[float, ...] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Choose rank and regularisation on validation plays; test the chosen model once.

    Split buckets below 64 are fitted, 64 to 79 validate, and the rest tests
    the model of the best setting, fitted on all buckets below 80 and saved in
    '<out>/model'.  One row per setting.
    """
    target = output_dir(spark, "als_parameter_search", out_dir)
    lines = src.read_play_lines(spark, table_path(tables_dir, "play_lines"), heavy=True)
    plays = ratings.rating_split_assignment(src.typed_plays(lines, packed=True))
    plays = materialize(plays.select("user_id", "song_id", "rating", "bucket"), "bucketed-plays", f"{target}/plays")
    fit, validation = plays.where("bucket < 64"), plays.where("bucket BETWEEN 64 AND 79")
    fit_rows = fit.count()
    settings = list(product(sorted(ranks), sorted(reg_params)))
    scores = [_score(fitted_model(fit, rank=rank, reg_param=reg), validation) for rank, reg in settings]
    best = min(range(len(settings)), key=lambda i: (scores[i][1] is None, scores[i][1] or 0.0, i))
    rank, reg = settings[best]
    chosen = fitted_model(plays.where("bucket < 80"), f"{target}/model", rank=rank, reg_param=reg)
    _, test_rmse = _score(chosen, plays.where("bucket >= 80"))
    rows = [
        (*setting, fit_rows, *score, i == best, test_rmse if i == best else None)
        for i, (setting, score) in enumerate(zip(settings, scores))
    ]
    return spark.createDataFrame(
        rows,
        "rank INT, reg_param DOUBLE, fit_rows BIGINT, scored_rows BIGINT, validation_rmse DOUBLE, "
        "chosen BOOLEAN, test_rmse DOUBLE",
    )


def recommendation_hit_rate(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """How many held-out songs each user's list contains, and how many the most rated songs do.

    Writes '<out>/hits' and '<out>/shares', the share of users with a hit for
    both lists; returns the hits.
    """
    target = output_dir(spark, "recommendation_hit_rate", out_dir)
    train, test, model = shared_recommender(spark, tables_dir)
    hits = rec.list_hits(train, test, rec.recommend_for_all_users(model, k), k)
    hits = conform(hits, "user_id INT, test_songs BIGINT, model_hits BIGINT, popular_hits BIGINT")
    hits.write.mode("overwrite").parquet(f"{target}/hits")
    hits = spark.read.schema(hits.schema).parquet(f"{target}/hits")
    share = lambda name: F.avg((F.col(name) > 0).cast("double")).alias(name.replace("hits", "share"))
    hits.agg(F.count(F.lit(1)).alias("users"), share("model_hits"), share("popular_hits")).write.mode("overwrite").parquet(
        f"{target}/shares"
    )
    return hits


def song_mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE of predicting each song's mean training rating."""
    train, test = split_plays(spark, tables_dir)
    scored = rec.song_mean_baseline(train, test)
    err = F.col("rating").cast("double") - F.col("prediction")
    return conform(
        scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.count(F.when(F.col("fallback"), 1)).alias("song_fallback_rows"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
        ),
        "test_rows BIGINT, song_fallback_rows BIGINT, rmse DOUBLE",
    )


# Equivalent SQL (DuckDB, over a ``play_lines`` view) for the baseline job.
SONG_MEAN_BASELINE_RMSE_SQL = f"""
WITH sides AS ({src.SPLIT_PLAYS_SQL}),
     train AS (SELECT * FROM sides WHERE side = 'train'),
     test AS (SELECT * FROM sides WHERE side = 'test'),
     song_means AS (SELECT song_id, avg(CAST(rating AS DOUBLE)) AS song_mean FROM train GROUP BY song_id),
     scored AS (SELECT t.rating, m.song_mean,
                       coalesce(m.song_mean, (SELECT avg(CAST(rating AS DOUBLE)) FROM train)) AS prediction
                FROM test t LEFT JOIN song_means m ON t.song_id = m.song_id)
SELECT CAST(count(*) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE song_mean IS NULL) AS BIGINT) AS song_fallback_rows,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM scored
"""
