"""Spark's built-in image source, keyed and converted to RGB.

``spark.read.format("image")`` decodes files with the JVM's image codecs
into a struct whose bytes are grey, BGR or BGRA.  These helpers key its rows
by file stem and reorder the bytes to the RGB layout the rest of the library
uses, so folders of JPEG or PNG files can be read without the PNG decoder.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.images import image_id_of


@F.pandas_udf(T.BinaryType())
def bgr_to_rgb_udf(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Image-source bytes (grey, BGR or BGRA per pixel) as RGB bytes."""
    out = []
    for raw, n in zip(data, channels):
        if raw is None or n is None or n <= 0:
            out.append(None)
            continue
        pixels = np.frombuffer(raw, dtype=np.uint8).reshape(-1, int(n))
        if n == 1:
            rgb = np.repeat(pixels, 3, axis=1)
        else:
            rgb = pixels[:, [2, 1, 0]]
        out.append(np.ascontiguousarray(rgb).tobytes())
    return pd.Series(out)


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decode an image folder with Spark's image source: (path, image_id, status, height, width, source_channels, rgb).

    Files the codecs cannot read come back with status 'undecodable' and no
    raster, instead of failing the job.
    """
    images = spark.read.format("image").option("dropInvalid", False).load(folder)
    ok = F.col("image.height") > 0
    return images.select(
        F.col("image.origin").alias("path"),
        image_id_of(F.col("image.origin")).alias("image_id"),
        F.when(ok, "ok").otherwise("undecodable").alias("status"),
        F.when(ok, F.col("image.height")).alias("height"),
        F.when(ok, F.col("image.width")).alias("width"),
        F.when(ok, F.col("image.nChannels")).alias("source_channels"),
        F.when(ok, bgr_to_rgb_udf(F.col("image.data"), F.col("image.nChannels"))).alias("rgb"),
    )
