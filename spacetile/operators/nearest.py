"""The nearest box of every point, however far away.

Most points lie in a box, often in many. The boxes on a tile are tried from the
smallest up, and a point leaves with the first that covers it, so the other boxes
around it cost nothing. For
each of the others the search goes from large blocks of boxes to small ones, and
keeps only the blocks that can still hold the nearest box, as nearest-neighbour
requests do. So no point meets more than a few tiles of boxes, even where the
nearest box is at the other end of the plane.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetile.operators.join import fitting_grid, on_tiles, salted_tile_join
from spacetile.operators.search import tiles_near
from spacetile.operators.tiling import EqualGrid, tile_points
from spacetile.sources.storage import checkpoint

#: Boxes that an average tile of the search holds.
BOXES_PER_TILE = 16
#: Boxes that are tried at once for the points of a tile, and tiles along an axis at the most.
TRIED, MOST_TILES = 64, 64
_BOX = ("xmin", "ymin", "xmax", "ymax")


def squared_gap(x: Column, y: Column, box: str) -> Column:
    """Squared distance of a point from the box whose bounds are columns of ``box``; 0 inside it."""
    dx = F.greatest(F.col(f"{box}.xmin") - x, F.lit(0.0), x - F.col(f"{box}.xmax"))
    dy = F.greatest(F.col(f"{box}.ymin") - y, F.lit(0.0), y - F.col(f"{box}.ymax"))
    return dx * dx + dy * dy


def first_covering(x: np.ndarray, y: np.ndarray, boxes: list[np.ndarray]) -> np.ndarray:
    """Place of the first of ``boxes`` (xmin, ymin, xmax, ymax) that covers each point, or -1."""
    first, left = np.full(len(x), -1), np.arange(len(x))
    for start in range(0, len(boxes[0]), TRIED):
        if not len(left):
            break
        xmin, ymin, xmax, ymax = (side[start : start + TRIED] for side in boxes)
        px, py = x[left, None], y[left, None]
        inside = (px >= xmin) & (px <= xmax) & (py >= ymin) & (py <= ymax)
        hit = inside.any(axis=1)
        first[left[hit]] = start + inside[hit].argmax(axis=1)
        left = left[~hit]
    return first


def smallest_covering(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """``point_id, area, rect_id`` for each point in a box: the smallest one, or that with the lowest ``rect_id`` among equals.

    ``boxes`` have their ``area``.
    """
    grid = fitting_grid(points, boxes, MOST_TILES)

    def find(points: pa.Table, boxes: pa.Table) -> pa.Table:
        boxes = boxes.sort_by([("area", "ascending"), ("rect_id", "ascending")])
        first = first_covering(points["x"].to_numpy(), points["y"].to_numpy(), [boxes[c].to_numpy() for c in _BOX])
        found = boxes.take(pa.array(first[first >= 0]))
        return pa.table({"point_id": points["point_id"].filter(pa.array(first >= 0)), "area": found["area"], "rect_id": found["rect_id"]})

    return on_tiles(tile_points(points.select("point_id", "x", "y"), grid), grid.tile_boxes(boxes), find, "point_id long, area double, rect_id long")


def nearest_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """``point_id, rect_id, dist`` for each of ``points`` (``point_id, x, y``): the box with the least distance.

    Ties go to the smallest box and then to the lowest ``rect_id``. Without boxes, ``rect_id`` and ``dist`` are null.
    """
    boxes = boxes.select("rect_id", *_BOX)
    area = (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))
    covering = smallest_covering(points, boxes.withColumn("area", area))
    inside = checkpoint(covering.groupBy("point_id").agg(F.min(F.struct(F.lit(0.0).alias("d2"), "area", "rect_id")).alias("best")))
    left = checkpoint(points.select("point_id", "x", "y").join(inside, "point_id", "left_anti"))

    # A box belongs to the tile of its middle; a tile is known by the bounds of its boxes.
    placed = boxes.withColumn("x", F.col("xmin") / 2 + F.col("xmax") / 2).withColumn("y", F.col("ymin") / 2 + F.col("ymax") / 2)
    n, depth = boxes.count(), 1
    while 16**depth * BOXES_PER_TILE < n:
        depth += 1
    grid = EqualGrid.over(placed, 4**depth, 4**depth)
    placed = placed.select(F.col("rect_id").alias("point_id"), *_BOX, area.alias("area"), grid.tile("x", "y"))
    bounds = [pick(c).alias(c) for c, pick in zip(_BOX, (F.min, F.min, F.max, F.max))]
    tiles = checkpoint(placed.groupBy("tile_id").agg(F.count(F.lit(1)).alias("n_points"), *bounds))
    requests = left.select(F.col("point_id").alias("request_id"), F.col("x").alias("qx"), F.col("y").alias("qy"), F.lit(1).cast("long").alias("k"))
    met = salted_tile_join(placed, checkpoint(tiles_near(tiles, requests, grid.ny, depth)), F.lit(True))
    gap = squared_gap(F.col("b.qx"), F.col("b.qy"), "p")
    best = F.min(F.struct(gap.alias("d2"), F.col("p.area").alias("area"), F.col("p.point_id").alias("rect_id"))).alias("best")
    beside = met.groupBy(F.col("b.request_id").alias("point_id")).agg(best)

    found = left.select("point_id").join(beside, "point_id", "left").union(inside)
    return found.select("point_id", F.col("best.rect_id").alias("rect_id"), F.sqrt("best.d2").alias("dist"))
