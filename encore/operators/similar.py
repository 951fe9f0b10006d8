"""Songs that share their raters, exactly, however many songs one user rated.

A user with n songs gives n^2 / 2 pairs of songs.  They are not shuffled one by
one: each song gets, from each of its raters, the list of that user's songs with
more raters, and the pairs are made and counted where the lists arrive.  So the
songs with the most raters have the shortest lists.

The few users with the most songs are left out of that.  Which of them rated a
song is kept as bits of one number instead, and two songs' common bits are added
to their count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.plans.common import materialize

#: Pairs that one task makes and counts, on average.
TASK_PAIRS = 1_000_000


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar partners of each song; equal ones by the smaller id."""
    either = F.col("raters") + F.col("similar_raters") - F.col("common_raters")
    order = Window.partitionBy("song_id").orderBy(F.desc("similarity"), "similar_id")
    scored = pairs.withColumn("similarity", F.col("common_raters") / either)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _common(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseAND(F.col(b))).cast("bigint")


def _counted(rated: DataFrame, songs: DataFrame) -> DataFrame:
    """Pairs of songs with a common rater: the columns of ``songs``, once more as other_*, and n, the common raters."""
    song = F.struct("raters", "song_id", "busy")
    lists = rated.join(songs, "song_id").groupBy("user_id").agg(F.sort_array(F.collect_list(song)).alias("songs"))
    lists = materialize(lists.select("songs", F.size("songs").cast("bigint").alias("n")).where("n > 1"), "songs-of-users")
    pairs = lists.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    each = lists.select("songs", "n", F.posexplode("songs").alias("place", "song")).where("place < n - 1")
    rest = F.slice("songs", F.col("place") + 2, F.col("n").cast("int"))
    # One array for each column takes a fraction of the bytes of an array of structs.
    others = each.select("song.*", rest.alias("rest")).select(
        *songs.columns, *[F.col("rest")[c].alias(f"other_{c}") for c in songs.columns]
    )
    others = others.repartition(1 + int(pairs) // TASK_PAIRS, "song_id")
    names = [f"other_{c}" for c in songs.columns]
    both = others.select(*songs.columns, F.inline(F.arrays_zip(*names)).alias(*names))
    return both.groupBy(*songs.columns, *names).agg(F.count(F.lit(1)).alias("n"))


def similar_songs(plays: DataFrame, k: int = 10, least_common: int = 2, busiest: int = 8) -> DataFrame:
    """For every song the ``k`` songs with the largest share of common raters.

    ``plays`` holds user_id and song_id; repeated plays count once and plays
    without a user or song not at all.  Gives song_id, rank, similar_id,
    common_raters and similarity: common raters divided by the users who rated
    either song.  Pairs with fewer than ``least_common`` common raters are left
    out.  ``busiest`` (at most 10) is how many users are counted by bits; it
    changes the work, never the result.
    """
    rated = materialize(plays.select("user_id", "song_id").dropna().distinct(), "song-raters")
    by_songs = rated.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(busiest)
    busy = [row.user_id for row in by_songs.collect()]
    bit = F.lit(0)
    for place, user in enumerate(busy):
        bit = F.when(F.col("user_id") == user, 1 << place).otherwise(bit)
    songs = rated.groupBy("song_id").agg(F.count(F.lit(1)).alias("raters"), F.sum(bit).cast("int").alias("busy"))
    songs = materialize(songs.where(F.col("raters") >= least_common), "rated-songs")

    counts = _counted(rated.where(~F.col("user_id").isin(busy)), songs)
    counts = counts.withColumn("common_raters", F.col("n") + _common("busy", "other_busy"))
    seen_from = lambda own, far: F.struct(
        F.col(f"{own}song_id").alias("song_id"),
        F.col(f"{own}raters").alias("raters"),
        F.col(f"{far}song_id").alias("similar_id"),
        F.col(f"{far}raters").alias("similar_raters"),
        "common_raters",
    )
    sides = F.explode(F.array(seen_from("", "other_"), seen_from("other_", ""))).alias("pair")
    pairs = counts.where(F.col("common_raters") >= least_common).select(sides).select("pair.*")

    found = _ranked(pairs, k).unionByName(_ranked(_shared_by_busy(songs, k, least_common, busiest), k))
    # A pair may come from both sides; only the first knows all its common raters.
    key = ["song_id", "raters", "similar_id", "similar_raters"]
    whole = found.groupBy(*key).agg(F.max("common_raters").alias("common_raters"))
    return _ranked(whole, k).select("song_id", "rank", "similar_id", "common_raters", "similarity")


def _shared_by_busy(songs: DataFrame, k: int, least_common: int, busiest: int) -> DataFrame:
    """Pairs that may be among a song's ``k`` best although only busy users rated both songs.

    With the same number of busy users in common, a song with fewer raters is
    more similar.  So for each set of busy users and each such number the k + 1
    songs with the fewest raters are enough (one may be the song itself).
    There are at most 2^busiest sets, whatever the number of songs.
    """
    fewest = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("similar_raters", "similar_id"))
    partners = songs.select(
        F.col("song_id").alias("similar_id"), F.col("raters").alias("similar_raters"), F.col("busy").alias("similar_busy")
    )
    partners = partners.withColumn("place", fewest("similar_busy")).where(F.col("place") <= k + 1)
    sets = songs.where(F.bit_count("busy") >= least_common).select("busy").distinct()
    sets = sets.withColumn("similar_busy", F.explode(F.sequence(F.lit(0), F.lit(2**busiest - 1))))
    sets = sets.withColumn("common_raters", _common("busy", "similar_busy")).where(F.col("common_raters") >= least_common)
    best = sets.join(partners.drop("place"), "similar_busy").withColumn("place", fewest("busy", "common_raters"))
    best = best.where(F.col("place") <= k + 1).drop("place", "similar_busy")
    pairs = songs.join(F.broadcast(best), "busy").where(F.col("song_id") != F.col("similar_id"))
    return pairs.select("song_id", "raters", "similar_id", "similar_raters", "common_raters")
