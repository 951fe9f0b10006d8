"""Photos that are nearly the same, sample by sample, found as an equi-join of cells.

Every photo is summed up in horizontal bands.  The sums of two photos can't
differ by more than their samples do, so near copies lie in the same or the next
cell of those sums; only such pairs are compared.  Equal photos are compared once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans.common import materialize

BANDS = 4


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_sums(rgb: pd.Series) -> pd.Series:
    """Red, green and blue sums of each horizontal band of a photo, from top to bottom."""
    bands = lambda raster: np.array_split(np.frombuffer(raster, dtype=np.uint8).reshape(-1, 3), BANDS)
    return rgb.map(lambda raster: np.concatenate([band.sum(axis=0, dtype=np.int64) for band in bands(raster)]))


# The sums are used in several columns, but made once.
band_sums = band_sums.asNondeterministic()


@F.pandas_udf(T.LongType())
def total_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    """Sum of the absolute differences of all samples of two photos of one size."""
    samples = lambda raster: np.frombuffer(raster, dtype=np.uint8).astype(np.int16)
    return pd.Series([int(np.abs(samples(x) - samples(y)).sum(dtype=np.int64)) for x, y in zip(a, b)], dtype="int64")


def near_copies(photos: DataFrame, others: DataFrame, difference: int = 3) -> DataFrame:
    """Photos that are near copies of one of ``others``: image_id, match_id (the smallest id it matches).

    Both sides have image_id, height, width and rgb.  Near copies have one size,
    and their samples differ by ``difference`` or less on average.
    """
    size = ["height", "width"]

    def described(side: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """All photos of a side by content, and one row per content with its sums."""
        content = F.sha2(F.concat(F.concat_ws("x", *size).cast("binary"), "rgb"), 256).alias("content")
        rows = materialize(side.select("image_id", *size, "rgb", content, band_sums("rgb").alias("sums")), name)
        looks = rows.groupBy("content").agg(F.min(F.struct("image_id", *size, "sums")).alias("look"))
        return rows, looks.select("content", "look.*").withColumn("limit", F.col("height").cast("bigint") * F.col("width") * 3 * difference)

    own, own_looks = described(photos, "photos")
    other, other_looks = described(others, "other-photos")
    cells = [f"cell_{band}" for band in range(BANDS)]
    brightness = lambda band: sum(F.element_at("sums", 3 * band + channel) for channel in (1, 2, 3))
    # Twice the limit wide, so that a photo reaches into two cells at most.
    cell = lambda value: F.floor(value / (2 * F.col("limit") + 1))
    placed = own_looks.withColumns({name: cell(brightness(band)) for band, name in enumerate(cells)})
    reach = lambda band: F.sequence(cell(brightness(band) - F.col("limit")), cell(brightness(band) + F.col("limit")))
    reached = reduce(lambda rows, band: rows.withColumn(cells[band], F.explode(reach(band))), range(BANDS), other_looks)
    reached = reached.select(*size, *cells, F.col("image_id").alias("match_id"), F.col("sums").alias("match_sums"))
    apart = F.aggregate(F.zip_with("sums", "match_sums", lambda a, b: F.abs(a - b)), F.lit(0).cast("bigint"), lambda total, d: total + d)
    pairs = placed.join(reached, [*size, *cells]).where(apart <= F.col("limit")).select("content", "image_id", "match_id", "limit")

    rasters = other.select(F.col("image_id").alias("match_id"), F.col("rgb").alias("match_rgb"))
    compared = pairs.join(own.select("image_id", "rgb"), "image_id").join(rasters, "match_id")
    near = compared.where(total_difference("rgb", "match_rgb") <= F.col("limit"))
    near = materialize(near.groupBy("content").agg(F.min("match_id").alias("match_id")), "near-contents")
    return own.select("image_id", "content").join(near, "content").select("image_id", "match_id")
