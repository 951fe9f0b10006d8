"""Tell rows that can match a list of keys from those that can't, before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.plans.common import materialize

#: Bits that one row of a bitmap table holds.
BITMAP_BITS = 32768
#: Rows of the table, at most; with 4 KB each it stays below 8 MB however many keys there are.
BITMAPS = 2000


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may be among ``keys``, rows whose key is NULL or surely isn't).

    ``keys`` has one column of the same type.  A bitmap of hashed keys goes to
    every task.  The more keys, the more other rows pass as possible, so the
    first result still has to be joined; the second needs no join.
    """
    keys = keys.toDF("wanted").where("wanted IS NOT NULL")
    bitmaps = min(BITMAPS, 1 + 16 * keys.count() // BITMAP_BITS)
    spread = lambda value: (F.pmod(F.xxhash64(value), F.lit(bitmaps)), F.pmod(F.shiftright(F.xxhash64(value), 24), F.lit(BITMAP_BITS)))
    row, bit = spread(F.col("wanted"))
    table = keys.groupBy(row.alias("bitmap_row")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    table = materialize(table, "key-bitmaps")
    row, bit = spread(F.col(f"row.{key}"))
    packed = rows.select(F.struct("*").alias("row"))
    packed = packed.select("row", row.alias("bitmap_row"), bit.cast("int").alias("bit"))
    joined = packed.join(F.broadcast(table), "bitmap_row", "left")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)) % 2 == 1
    possible = F.coalesce(is_set, F.lit(False)) & F.col(f"row.{key}").isNotNull()
    return joined.where(possible).select("row.*"), joined.where(~possible).select("row.*")
