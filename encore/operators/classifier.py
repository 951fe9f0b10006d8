"""Tell classes of photos apart by the mean colours of their quarters.

The model is one normal distribution per class, all with the same deviation
per feature.  It is fitted in one aggregation and is a small table with a row
per class, so it can be written, read and broadcast like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Mean red, green and blue of four quarters.
FEATURES = range(12)
#: Deviations below one step of an 8-bit sample are rounding.
LEAST_VARIANCE = 1.0
MODEL_COLUMNS = "label INT, share DOUBLE, centre ARRAY<DOUBLE>, variance ARRAY<DOUBLE>"


def _halves(n: int) -> tuple[slice, slice]:
    """First and last half of ``n`` places; the middle one of an odd number belongs to neither."""
    half = max(n // 2, 1)
    return slice(0, half), slice(n - half, n)


def quarter_colours(pixels: np.ndarray) -> list[float]:
    """Mean red, green and blue of an image's top left, top right, bottom left and bottom right quarter."""
    rows, columns = (_halves(n) for n in pixels.shape[:2])
    return np.concatenate([pixels[r, c].mean(axis=(0, 1)) for r in rows for c in columns]).tolist()


@F.pandas_udf(ArrayType(DoubleType()))
def quarter_colours_udf(rgb: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    shaped = (np.frombuffer(b, dtype=np.uint8).reshape(h, w, 3) for b, h, w in zip(rgb, height, width))
    return pd.Series([quarter_colours(pixels) for pixels in shaped], dtype=object)


def fit_classes(examples: DataFrame) -> DataFrame:
    """Per label its share of the examples, mean features and the deviation that all classes share.

    ``examples`` holds label and features; rows without a label are left out.
    """
    value = lambda i: F.get("features", F.lit(i))
    classes = examples.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(value(i)) for i in FEATURES]).alias("centre"),
        F.array(*[F.var_pop(value(i)) for i in FEATURES]).alias("own"),
    )
    within = [F.greatest(F.sum(F.col("n") * F.get("own", F.lit(i))) / F.sum("n"), F.lit(LEAST_VARIANCE)) for i in FEATURES]
    overall = classes.agg(F.sum("n").alias("total"), F.array(*within).alias("variance"))
    return classes.crossJoin(F.broadcast(overall)).select("label", (F.col("n") / F.col("total")).alias("share"), "centre", "variance")


def classify(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Adds predicted, the most likely class, and its probability; both NULL if the model has no class.

    Of equally likely classes the one with the smallest label is taken.
    """
    classes = model.agg(F.sort_array(F.collect_list(F.struct(*model.columns))).alias("classes"))
    joined = examples.crossJoin(F.broadcast(classes))  # one row with one entry per label

    def likelihood(c):
        far = F.zip_with("features", c["centre"], lambda x, m: (x - m) * (x - m))
        scaled = F.zip_with(far, c["variance"], lambda d, v: d / v)
        return F.log(c["share"]) - F.aggregate(scaled, F.lit(0.0), lambda total, d: total + d) / 2

    # The best entry is the largest, so labels count downwards.
    scores = F.transform("classes", lambda c: F.struct(likelihood(c).alias("score"), (-c["label"]).alias("minus_label")))
    scored = joined.withColumn("scores", scores).withColumn("best", F.array_max("scores"))
    relative = F.transform("scores", lambda s: F.exp(s["score"] - F.col("best.score")))
    probability = 1 / F.aggregate(relative, F.lit(0.0), lambda total, r: total + r)
    return scored.select(
        *examples.columns,
        (-F.col("best.minus_label")).alias("predicted"),
        F.when(F.col("best").isNotNull(), probability).alias("probability"),
    )
