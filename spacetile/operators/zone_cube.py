"""Gi* hot spots over areas of any shape of neighbourhood, and trends of places over the days.

Where the cube of equal cells finds a cell's neighbours by its indices, areas
have theirs given by a table of pairs, here those whose rectangles touch. The
score is the same: how far the counts of a block exceed what its number of cells
would lead one to expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetile.operators.cube import gi_star
from spacetile.operators.tiling import EqualGrid
from spacetile.sources.storage import checkpoint


def touching_boxes(boxes: DataFrame, key: str, side: int = 32) -> DataFrame:
    """``a, b``: every pair of boxes that share a point, in both orders and each with itself."""
    e = boxes.agg(F.min("xmin"), F.max("xmax"), F.min("ymin"), F.max("ymax")).first()
    grid = EqualGrid(*(float(v or 0) for v in e), side, side)
    placed = grid.tile_boxes(boxes.select(key, "xmin", "ymin", "xmax", "ymax"))
    meet = (F.col("p.xmin") <= F.col("q.xmax")) & (F.col("q.xmin") <= F.col("p.xmax")) & (F.col("p.ymin") <= F.col("q.ymax")) & (F.col("q.ymin") <= F.col("p.ymax"))
    pairs = placed.alias("p").join(placed.alias("q"), (F.col("p.tile_id") == F.col("q.tile_id")) & meet)
    return pairs.select(F.col(f"p.{key}").alias("a"), F.col(f"q.{key}").alias("b")).distinct()


def area_hotspots(counts: DataFrame, neighbours: DataFrame, key: str, days: int = 31) -> DataFrame:
    """``<key>, day_idx, n, z`` for every area of ``neighbours`` (``a, b``, each area with itself too) and every day.

    ``counts`` has ``<key>, day_idx, n`` for cells with a count; others, and areas without neighbours, are no cells. A
    cell's block is its own and the neighbouring areas on its own, the last and the next day. ``z`` is null where all
    counts are equal or the block is everything.
    """
    areas = neighbours.select(F.col("a").alias(key)).distinct()
    every = areas.select(key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(days - 1).cast("long"))).alias("day_idx"))
    cells = checkpoint(every.join(counts, [key, "day_idx"], "left").select(key, "day_idx", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    number, total, squares = cells.agg(F.count(F.lit(1)), F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    mean = total / number if number else 0.0
    deviation = max(0.0, squares / number - mean * mean) ** 0.5 if number else 0.0

    # Each count goes to the cells in whose blocks it lies.
    sent = cells.withColumnRenamed(key, "b").join(neighbours, "b").select(F.col("a").alias(key), F.explode(F.array(*(F.col("day_idx") + k for k in (-1, 0, 1)))).alias("day_idx"), "n")
    blocks = sent.groupBy(key, "day_idx").agg(F.sum("n").alias("l"), F.count(F.lit(1)).alias("w"))
    return cells.join(blocks, [key, "day_idx"]).select(key, "day_idx", "n", gi_star(F.col("l"), F.col("w"), number, mean, deviation).alias("z"))


def rise(series: Column, days: int) -> tuple[Column, Column]:
    """The Mann-Kendall trend of an array of ``days`` values: later values above earlier ones less those below, and its score.

    The score corrects for equal values and is null when all are equal.
    """
    ahead = lambda n, i: F.aggregate(F.slice(series, i + 2, days), F.lit(0).cast("long"), lambda s, later: s + F.signum(later - n).cast("long"))
    s = F.aggregate(F.transform(series, ahead), F.lit(0).cast("long"), lambda total, x: total + x)
    # A group of t equal values takes t(t - 1)(2t + 5) off the variance, (t - 1)(2t + 5) for each value.
    equal = F.transform(series, lambda n: F.size(F.filter(series, lambda m: m == n)).cast("long"))
    ties = F.aggregate(equal, F.lit(0).cast("long"), lambda total, t: total + (t - 1) * (2 * t + 5))
    variance = (F.lit(days * (days - 1) * (2 * days + 5)) - ties) / F.lit(18)
    return s, F.when(variance > 0, (s - F.signum(s)) / F.sqrt(variance))


def place_trends(scored: DataFrame, days: int = 31, z_min: float = 1.96) -> DataFrame:
    """``lat_idx, lon_idx, n_trips, hot_days, s, trend_z`` for each place of a scored cube (``lat_idx, lon_idx, day_idx, n, z``).

    ``hot_days`` counts the days with a score above ``z_min``; ``s`` and ``trend_z`` tell whether the daily counts rise or fall.
    """
    daily = F.transform(F.array_sort(F.collect_list(F.struct("day_idx", "n"))), lambda d: d["n"])  # one value for each day of the cube
    places = scored.groupBy("lat_idx", "lon_idx").agg(
        F.sum("n").alias("n_trips"), F.count(F.when(F.col("z") > z_min, 1)).alias("hot_days"), daily.alias("series")
    )
    s, trend = rise(F.col("series"), days)
    return places.select("lat_idx", "lon_idx", "n_trips", "hot_days", s.alias("s"), trend.alias("trend_z"))
