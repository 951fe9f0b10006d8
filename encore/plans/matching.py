"""Jobs that compare product images: look-alike search, classification against a
support set or by a trained model, standardised model input, and a train split
without test photos.

Every file that a job needs is decoded once into a few numbers per image; all
comparing is done on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import classifier, features
from encore.operators import images as img
from encore.operators.near_photos import near_copies
from encore.operators.nearest import nearest_points
from encore.operators.photos import decode_photos
from encore.plans.common import conform, materialize, output_dir
from encore.plans.images import catalog_rows, image_files

#: Test splits and the support splits they are compared with.
SCENARIOS = {
    "main": (["main_test"], ["main_support"]),
    "new": (["new_test"], ["new_support"]),
    "merged": (["main_test", "new_test"], ["main_support", "new_support"]),
}
TEST_SPLITS, SUPPORT_SPLITS = SCENARIOS["merged"]


def _described(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Mean colours of the images that ``rows`` refer to, written once."""
    totals = features.channel_totals(features.files_of(image_files(spark, tables_dir), rows))
    return materialize(features.mean_colours(totals), "mean-colours")


def catalog_image_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every test image the ``k`` support images whose mean colour is nearest, over all classes."""
    rows = catalog_rows(spark, tables_dir).where(F.col("split").isin(TEST_SPLITS + SUPPORT_SPLITS))
    colours = _described(spark, tables_dir, rows).withColumnRenamed("image_id", "id")
    of_splits = lambda splits: rows.where(F.col("split").isin(splits)).select(F.col("image_id").alias("id")).distinct()
    queries = colours.join(of_splits(TEST_SPLITS), "id", "left_semi")
    candidates = colours.join(of_splits(SUPPORT_SPLITS), "id", "left_semi")
    found = nearest_points(queries, candidates, features.CHANNELS, k)
    return conform(
        found.withColumnRenamed("id", "image_id").withColumn("distance", F.round("distance", 6)),
        "image_id BIGINT, rank INT, match_id BIGINT, distance DOUBLE",
    )


def support_set_classification(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify test images by the nearest class average of their support set.

    Writes '<out>/predictions' and '<out>/accuracy', the share of correct
    predictions per scenario; returns the predictions.
    """
    target = output_dir(spark, "support_set_classification", out_dir)
    rows = catalog_rows(spark, tables_dir).where(F.col("split").isin(TEST_SPLITS + SUPPORT_SPLITS))
    rows = rows.select("split", "file_name", "row_no", "image_id", F.col("article_type_id").alias("label"))
    examples = materialize(rows.join(_described(spark, tables_dir, rows), "image_id"), "described-rows")

    def side(place: int) -> DataFrame:
        names = [F.when(F.col("split").isin(splits[place]), F.lit(name)) for name, splits in SCENARIOS.items()]
        return examples.select("*", F.explode(F.array_compact(F.array(*names))).alias("scenario"))

    classified = features.nearest_class(side(0), features.class_averages(side(1)))
    classified.withColumn("distance", F.round("distance", 6)).write.mode("overwrite").parquet(f"{target}/predictions")
    written = spark.read.schema(classified.schema).parquet(f"{target}/predictions")
    correct = F.avg(F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).cast("double"))
    accuracy = written.groupBy("scenario").agg(F.count(F.lit(1)).alias("rows"), correct.alias("correct_share"))
    accuracy.write.mode("overwrite").parquet(f"{target}/accuracy")
    return conform(
        written,
        "scenario STRING, file_name STRING, row_no BIGINT, image_id BIGINT, label INT, predicted INT, distance DOUBLE",
    )


def standardised_examples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled images as float pixels, each channel standardised over all pixels of the train split.

    Writes '<out>/channel_statistics' (channel, mean, deviation), from which
    ``features.standardiser`` prepares later images the same way.
    """
    target = output_dir(spark, "standardised_examples", out_dir)
    rows = catalog_rows(spark, tables_dir)
    files = image_files(spark, tables_dir)
    train = rows.where(F.col("split") == "train").select("image_id")
    totals = materialize(features.channel_totals(features.files_of(files, train)), "channel-totals")
    statistics = features.channel_statistics(train.join(totals, "image_id"))
    statistics.write.mode("overwrite").parquet(f"{target}/channel_statistics")
    statistics = spark.read.schema(statistics.schema).parquet(f"{target}/channel_statistics")
    examples = img.labelled_examples(rows, decode_photos(features.files_of(files, rows)))
    return conform(
        img.transform_images(examples, features.standardiser(statistics), as_float=True),
        "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, label INT, height INT, width INT, pixels ARRAY<FLOAT>",
    )


def article_type_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a model that tells article types from photos and classify the main test split with it.

    Writes '<out>/model', '<out>/predictions' and '<out>/accuracy', the share
    of correct predictions per label and, where label is NULL, over all.
    Returns the predictions.
    """
    target = output_dir(spark, "article_type_classifier", out_dir)
    rows = catalog_rows(spark, tables_dir).where(F.col("split").isin("train", "main_test"))
    rows = rows.select("split", "file_name", "row_no", "image_id", F.col("article_type_id").alias("label"))
    photos = img.decoded_images(decode_photos(features.files_of(image_files(spark, tables_dir), rows)))
    colours = photos.select("image_id", classifier.quarter_colours_udf("rgb", "height", "width").alias("features"))
    examples = materialize(rows.join(colours, "image_id"), "photo-colours")

    classifier.fit_classes(examples.where(F.col("split") == "train")).write.mode("overwrite").parquet(f"{target}/model")
    model = spark.read.schema(classifier.MODEL_COLUMNS).parquet(f"{target}/model")
    predictions = conform(
        classifier.classify(examples.where(F.col("split") == "main_test"), model),
        "file_name STRING, row_no BIGINT, image_id BIGINT, label INT, predicted INT, probability DOUBLE",
    )
    predictions.write.mode("overwrite").parquet(f"{target}/predictions")
    written = spark.read.schema(predictions.schema).parquet(f"{target}/predictions")
    correct = F.avg(F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).cast("double"))
    accuracy = written.where(F.col("label").isNotNull()).rollup("label")
    accuracy.agg(F.count(F.lit(1)).alias("rows"), correct.alias("correct_share")).write.mode("overwrite").parquet(f"{target}/accuracy")
    return written


def train_without_leaks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The train split without photos that another split holds, under the same id or as a near copy.

    Writes '<out>/train', the rows that stay, and '<out>/removed', the others
    with the reason (same_image or near_copy) and a photo that they match;
    returns the rows that stay.
    """
    target = output_dir(spark, "train_without_leaks", out_dir)
    rows = catalog_rows(spark, tables_dir)
    in_train = F.col("split") == "train"
    held_out = rows.where(~in_train).select("image_id").distinct()
    own = rows.where(in_train).select("image_id").distinct().join(held_out, "image_id", "left_anti")
    photos = lambda ids: img.decoded_images(decode_photos(features.files_of(image_files(spark, tables_dir), ids)))
    same = held_out.select("image_id", F.col("image_id").alias("match_id"), F.lit("same_image").alias("reason"))
    near = near_copies(photos(own), photos(held_out)).withColumn("reason", F.lit("near_copy"))
    leaks = materialize(same.unionByName(near), "leaked-photos")
    train = rows.where(in_train)
    train.join(leaks, "image_id").write.mode("overwrite").parquet(f"{target}/removed")
    train.join(leaks, "image_id", "left_anti").write.mode("overwrite").parquet(f"{target}/train")
    return conform(
        spark.read.schema(train.schema).parquet(f"{target}/train"),
        "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, article_type_id INT, article_type_name STRING, category_id INT",
    )
