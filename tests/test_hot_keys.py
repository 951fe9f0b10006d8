"""One user, song or image with half of all rows: its joins must be split over several tasks."""

import pytest
from pyspark.sql import functions as F

from encore.operators import images, ratings
from encore.operators import recommend as rec

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def small_partitions(spark):
    before = {name: spark.conf.get(name, None) for name in SMALL_PARTITIONS}
    for name, value in SMALL_PARTITIONS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture()
def plays(spark):
    key = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 500).cast("int")
    return spark.range(0, 40_000, 1, 8).select(key.alias("user_id"), key.alias("song_id"), F.lit(3).alias("rating"))


def final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cold_start_filter_splits_hot_keys(small_partitions, plays):
    train = plays.where("user_id != 3")
    kept = ratings.cold_start_drop(train, plays)
    assert len(kept.collect()) == 40_000 - 80
    assert final_plan(kept).count("SortMergeJoin(skew=true)") >= 2


def test_song_mean_baseline_splits_hot_keys(small_partitions, plays):
    scored = rec.song_mean_baseline(plays.where("song_id != 3"), plays)
    assert sum(r["fallback"] for r in scored.collect()) == 80
    assert "SortMergeJoin(skew=true)" in final_plan(scored)


def test_duplicate_images_splits_hot_contents(small_partitions, spark):
    # Half of the files have one content, the others come in pairs.
    content = F.when(F.col("id") % 2 == 0, "same").otherwise(F.floor(F.col("id") / 4).cast("string")).cast("binary")
    files = spark.range(0, 20_000, 1, 8).select(F.format_string("%06d.png", "id").alias("path"), content.alias("content"))
    found = images.duplicate_images(files.withColumn("length", F.length("content").cast("bigint")))
    sizes = [r["group_size"] for r in found.collect()]
    assert (sizes.count(10_000), sizes.count(2)) == (10_000, 10_000)
    assert "SortMergeJoin(skew=true)" in final_plan(found)
