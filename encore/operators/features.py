"""What images look like in numbers: mean colours, class averages, standardised channels."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.images import decoded_images, in_slices
from encore.operators.nearest import euclidean
from encore.operators.photos import decode_photos
from encore.sources.images import image_path_for

CHANNELS = ["red", "green", "blue"]
#: Classes whose averages are this close to the nearest are as near.
TIE = 1e-9

_TOTALS = T.StructType(
    [T.StructField("pixels", T.LongType())]
    + [T.StructField(f"{kind}_{c}", T.LongType()) for kind in ("sum", "squares") for c in CHANNELS]
)


def _channel_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values = np.arange(256)
    for batch in in_slices(batches):
        rows = []
        for raster in batch["rgb"]:
            # A sample's square sums follow from how often each of the 256 values occurs.
            samples = np.frombuffer(raster.as_py(), dtype=np.uint8).reshape(-1, 3)
            counts = [np.bincount(samples[:, c], minlength=256) for c in range(3)]
            rows.append((len(samples), *[int(n @ values) for n in counts], *[int(n @ values**2) for n in counts]))
        totals = [pa.array(column, type=pa.int64()) for column in zip(*rows)]
        yield pa.record_batch([batch["image_id"], *totals], names=["image_id", *_TOTALS.names])


def files_of(files: DataFrame, rows: DataFrame, img_dir: str = "images") -> DataFrame:
    """The image files that some catalog row refers to, so that no other is decoded."""
    wanted = rows.select(image_path_for("image_id", img_dir).alias("path")).distinct()
    return files.join(wanted, "path", "left_semi")


def channel_totals(files: DataFrame) -> DataFrame:
    """Per decodable file: image_id, pixels, and each channel's sum and sum of squares, as whole numbers."""
    images = decoded_images(decode_photos(files))
    schema = T.StructType([images.schema["image_id"], *_TOTALS.fields])
    return images.select("image_id", "rgb").mapInArrow(_channel_totals, schema)


def mean_colours(totals: DataFrame) -> DataFrame:
    """Each image's mean red, green and blue, 0 to 255: image_id, red, green, blue."""
    return totals.select("image_id", *[(F.col(f"sum_{c}") / F.col("pixels")).alias(c) for c in CHANNELS])


def class_averages(examples: DataFrame, group: str = "scenario", label: str = "label") -> DataFrame:
    """Mean colour of each class, all classes of a group in one list: group, classes.

    A list has one entry per label, so its length is bounded by the label space.
    """
    averages = examples.groupBy(group, label).agg(*[F.avg(c).alias(c) for c in CHANNELS])
    return averages.groupBy(group).agg(F.sort_array(F.collect_list(F.struct(F.col(label).alias("label"), *CHANNELS))).alias("classes"))


def nearest_class(examples: DataFrame, classes: DataFrame, group: str = "scenario") -> DataFrame:
    """Adds predicted, the class with the nearest average, and its distance.

    Among classes within TIE of the least distance the smallest label wins.
    Both are NULL where the group has no class.
    """
    joined = examples.join(F.broadcast(classes), group, "left")
    own = [F.col(c) for c in CHANNELS]
    near = F.transform("classes", lambda c: F.struct(c["label"].alias("label"), euclidean(own, [c[n] for n in CHANNELS]).alias("distance")))
    joined = joined.withColumn("near", near)
    least = F.array_min(F.transform("near", lambda c: c["distance"]))
    # Labels are in order, so the first one that is near enough is the smallest.
    chosen = F.get(F.filter("near", lambda c: c["distance"] <= least + TIE), F.lit(0))
    return joined.withColumn("chosen", chosen).select(
        *examples.columns, F.col("chosen.label").alias("predicted"), F.col("chosen.distance").alias("distance")
    )


def channel_statistics(totals: DataFrame) -> DataFrame:
    """Mean and population deviation of each channel over all pixels: channel, mean, deviation.

    ``totals`` has one row per image as often as it counts.  Samples are taken
    as 0 to 1.  Sums are whole numbers of any size, so nothing is lost to
    rounding.  Without pixels the mean is 0 and the deviation 1; a deviation of
    0 counts as 1.
    """
    whole = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in _TOTALS.names]
    sums = totals.agg(*whole).first()
    n = int(sums["pixels"] or 0)
    rows = []
    for c in CHANNELS:
        if not n:
            rows.append((c, 0.0, 1.0))
            continue
        total, squares = int(sums[f"sum_{c}"]), int(sums[f"squares_{c}"])
        deviation = math.sqrt(Fraction(n * squares - total * total, (255 * n) ** 2))
        rows.append((c, float(Fraction(total, 255 * n)), deviation or 1.0))
    return totals.sparkSession.createDataFrame(rows, "channel STRING, mean DOUBLE, deviation DOUBLE")


def standardiser(statistics: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A per-image function for ``transform_images(..., as_float=True)`` from the rows of ``channel_statistics``."""
    known: dict[str, Sequence[float]] = {r["channel"]: (r["mean"], r["deviation"]) for r in statistics.collect()}
    mean, deviation = np.array([known[c] for c in CHANNELS]).T
    # All values that a channel can take, computed once in double precision.
    values = ((np.arange(256)[:, None] / 255 - mean) / deviation).astype(np.float32)

    def standardise(pixels: np.ndarray) -> np.ndarray:
        return values[pixels, np.arange(3)]

    return standardise
