"""Exact nearest neighbours between two sets of points, as equi-joins of cells.

Space is cut into cells at several widths.  Each query looks at the finest
width at which its own cell holds enough candidates.  The distance of the last
match found there is a radius that holds all true matches, ties included, so
only cells within it are searched and only pairs within it are sorted.  Dense
regions are compared in small cells, empty ones in wide cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.plans.common import materialize

#: Coordinates are at least 0 and below this.
EXTENT = 256.0
#: Cells of level n are EXTENT / 2^n wide.
LEVELS = range(0, 13)


def euclidean(a: list[Column], b: list[Column]) -> Column:
    """Distance of two points in double precision."""
    return F.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


def nearest_points(queries: DataFrame, candidates: DataFrame, axes: list[str], k: int = 5) -> DataFrame:
    """The ``k`` nearest candidates of every query: id, rank, match_id, distance.

    Both sides have an ``id`` and the coordinate columns ``axes``.  Equal
    distances go to the smaller match_id; with fewer than ``k`` candidates there
    are fewer ranks.  Points without a coordinate are left out.
    """
    placed = " AND ".join(f"{axis} IS NOT NULL" for axis in axes)
    # Of candidates at one point only the k smallest ids can ever match.
    order = Window.partitionBy(*axes).orderBy("id")
    few = candidates.where(placed).select("id", *axes).distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)
    points = materialize(few.groupBy(*axes).agg(F.sort_array(F.collect_list("id")).alias("ids")), "candidate-points")
    asked = materialize(queries.where(placed).select("id", *axes).distinct(), "query-points")
    places = materialize(asked.select(*axes).distinct(), "query-places")

    key = ["level", *[f"cell_{axis}" for axis in axes]]
    width = F.lit(EXTENT) / F.pow(F.lit(2.0), "level")
    cells = {f"cell_{axis}": F.floor(F.col(axis) / width) for axis in axes}
    at_levels = lambda rows: rows.withColumn("level", F.explode(F.lit(list(LEVELS)))).withColumns(cells)

    stored = materialize(at_levels(points), "candidate-cells")
    full = stored.groupBy(*key).agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") >= k).select(*key)
    finest = at_levels(places).join(materialize(full, "full-cells"), key).groupBy(*axes).agg(F.max("level").alias("level"))
    finest = places.join(finest, axes, "left").select(*axes, F.coalesce("level", F.lit(0)).alias("level"))
    finest = materialize(finest, "query-levels")

    def nearest(looked: DataFrame) -> DataFrame:
        """The best of the candidates in the cells looked at that are within ``radius``."""
        asked_at = [F.col(axis).alias(f"query_{axis}") for axis in axes]
        distance = euclidean([F.col(f"query_{a}") for a in axes], [F.col(a) for a in axes])
        pairs = looked.select(*key, "radius", *asked_at).join(stored, key).withColumn("distance", distance)
        pairs = pairs.where(F.col("distance") <= F.col("radius"))
        pairs = pairs.select(*[F.col(f"query_{a}").alias(a) for a in axes], "distance", F.explode("ids").alias("match_id"))
        best = Window.partitionBy(*axes).orderBy("distance", "match_id")
        return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    everywhere = F.lit(EXTENT * len(axes))
    own = nearest(finest.withColumns(cells).withColumn("radius", everywhere))
    radius = materialize(own.where(F.col("rank") == k).select(*axes, F.col("distance").alias("radius")), "query-radii")
    # With fewer than k candidates the one cell of level 0 holds them all.
    around = finest.join(radius, axes, "left").withColumn("radius", F.coalesce("radius", everywhere))
    # A little further, so that rounding leaves no tie out.
    reach, last = F.col("radius") * (1 + 1e-9) + 1e-9, F.pow(F.lit(2.0), "level") - 1
    for axis in axes:
        first_cell = F.greatest(F.floor((F.col(axis) - reach) / width), F.lit(0))
        last_cell = F.least(F.floor((F.col(axis) + reach) / width), last.cast("bigint"))
        around = around.withColumn(f"cell_{axis}", F.explode(F.sequence(first_cell, last_cell)))
    return asked.join(materialize(nearest(around), "nearest-points"), axes).select("id", "rank", "match_id", "distance")
