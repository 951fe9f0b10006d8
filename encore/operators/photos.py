"""Decode photo files of any common kind: PNG, interlaced PNG and JPEG.

Plain PNG is decoded where its bytes are.  Other photos are written to a
folder, one file each, and read back with Spark's image source, whose codecs
know JPEG and interlacing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from encore.functions.png import is_whole_png
from encore.operators.image_source import bgr_to_rgb_udf
from encore.operators.images import DECODED_TYPE, decode_images
from encore.plans.common import output_dir
from encore.sources.images import image_id_of

JPEG_START, PNG_START = "FFD8FF", "89504E470D0A1A0A"
#: A JPEG marker that ends image data: not an escaped byte, a restart or padding.
MARKER = re.compile(rb"\xff([^\x00\x01\xd0-\xd7\xff])", re.DOTALL)


def is_whole_jpeg(data: bytes) -> bool:
    """Whether a JPEG has its end marker after its last image data; codecs fill up cut files with grey."""
    place = 2
    while marker := MARKER.search(data, place):
        if marker[1] == b"\xd9":
            return True
        place = marker.end() + int.from_bytes(data[marker.end() : marker.end() + 2], "big")
    return False


@F.pandas_udf(BooleanType())
def _is_whole(content: pd.Series) -> pd.Series:
    return pd.Series([is_whole_jpeg(c) if c.startswith(b"\xff\xd8") else is_whole_png(c) for c in content], dtype=bool)


def photo_format(content="content"):
    """'jpeg' or 'png' by the first bytes, NULL for anything else."""
    start = F.hex(F.substring(content, 1, 8))
    return F.when(start.startswith(JPEG_START), "jpeg").when(start == PNG_START, "png")


def decode_photos(
    files: DataFrame, folder: str | None = None, plain: Callable[[DataFrame], DataFrame] = decode_images
) -> DataFrame:
    """Each file's path, length, format, image_id and decoded fields, whatever kind of photo it is.

    ``status`` is 'ok', 'empty' or 'undecodable'; cut-off photos are
    undecodable.  Sizes are as stored, orientation marks are ignored.  Photos
    that need a codec are written to a new folder inside ``folder`` (by default
    the session's shared folder); without such photos nothing is written.
    ``plain`` handles all other files: ``check_images`` leaves out the samples.
    """
    spark, kind = files.sparkSession, photo_format()
    # The 29th byte of a PNG tells whether it is interlaced.
    interlaced = (kind == "png") & (F.hex(F.substring("content", 29, 1)) == "01")
    coded = F.coalesce((kind == "jpeg") | interlaced, F.lit(False))
    own = plain(files.where(~coded).withColumn("format", kind))
    fields = [f for f in DECODED_TYPE.fields if f.name in own.columns]
    columns = ["path", "length", "image_id", "format", *[f.name for f in fields]]
    own, photos = own.select(*columns), files.where(coded)
    if photos.isEmpty():
        return own

    photos = photos.select("path", "length", image_id_of("path").alias("image_id"), kind.alias("format"), "content")
    target = f"{folder or output_dir(spark, 'coded-photos')}/{uuid.uuid4().hex}"
    name = F.concat_ws(":", "format", "length", "path").alias("photo")
    # The line break at the end of each file does no harm.
    whole = photos.where(_is_whole("content")).select(name, F.col("content").cast("string").alias("value"))
    whole.write.partitionBy("photo").text(target)
    known = {"status": F.lit("undecodable"), "detail": F.lit("cut off")}
    values = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    everything = own.unionByName(photos.where(~_is_whole("content")).select(*columns[:4], *values))
    if spark.read.format("binaryFile").option("recursiveFileLookup", True).load(target).select("path").isEmpty():
        return everything  # an empty folder doesn't name its column

    read = spark.read.format("image").option("dropInvalid", False).load(target)
    path, ok = F.regexp_replace("photo", "^[a-z]+:[0-9]*:", ""), F.col("image.height") > 0
    known = {
        "status": F.when(ok, "ok").otherwise("undecodable"),
        "detail": F.when(~ok, "no codec can read it"),
        "height": F.when(ok, F.col("image.height")),
        "width": F.when(ok, F.col("image.width")),
        "source_channels": F.when(ok, F.col("image.nChannels")),
        "rgb": F.when(ok, bgr_to_rgb_udf("image.data", "image.nChannels")),
    }
    part = lambda n: F.split_part("photo", F.lit(":"), F.lit(n))
    decoded = read.select(
        path.alias("path"),
        part(2).cast("bigint").alias("length"),
        image_id_of(path).alias("image_id"),
        part(1).alias("format"),
        *[known[f.name].alias(f.name) for f in fields],
    )
    return everything.unionByName(decoded)
