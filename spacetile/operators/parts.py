"""Parts of a point set that hold about equally many nearby points, however unevenly the points lie.

The points are cut into slabs of equal number by x, and each slab into parts of
equal number by y. Places in the order by x are counted exactly without sorting
everything in one task: rows are dealt out by ranges, placed within their range,
and moved on by the number of rows in the ranges before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetile.sources.storage import checkpoint

#: Points of a part, at the most; unless there are too few for one part, half as many at the least.
MOST_POINTS = 1_000


def with_place(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` and ``place``, each row's place from 0 in the given order; equal rows stand in any order, but no two share a place."""
    dealt = checkpoint(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))  # one row a range
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return dealt.withColumn("_within", within).join(F.broadcast(starts), "_range").select(*rows.columns, (F.col("_start") + F.col("_within")).alias("place"))


def part_sides(n: int, most: int = MOST_POINTS) -> tuple[int, int]:
    """Number of slabs, and of parts in each, for ``n`` points."""
    slabs = max(1, math.isqrt(n * 4 // (3 * most)))  # as many as there are parts in each, for parts three quarters full
    return slabs, max(1, math.ceil(math.ceil(n / slabs) / most))


def balanced_parts(points: DataFrame, most: int = MOST_POINTS) -> DataFrame:
    """``points`` (``point_id, x, y``) and ``part_id``.

    Parts are numbered along y within a slab and slab after slab along x, so neighbouring numbers are near each other.
    """
    n = points.count()
    slabs, parts = part_sides(n, most)
    placed = with_place(points, "x", "y", "point_id").withColumn("slab", F.expr(f"place * {slabs} div {max(1, n)}"))
    slab = Window.partitionBy("slab")
    ranked = placed.withColumn("row", F.row_number().over(slab.orderBy("y", "x", "point_id")) - 1).withColumn("size", F.count(F.lit(1)).over(slab))
    part = F.expr(f"slab * {parts} + row * ceil(size / {most}) div size")
    return ranked.select(*points.columns, part.alias("part_id"))
