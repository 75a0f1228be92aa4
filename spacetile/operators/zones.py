"""Locating trip pickups in rectangular zones.

Zones form a small dimension table.  After checking its size, it is tiled on
an equal grid over the zones' extent and broadcast; each trip computes its
tile with a projection and finds its candidate zones by a broadcast hash join
on the tile, with the closed rectangle test as residual condition.  The trip
side is never shuffled for the lookup, so a zone holding a large share of all
trips costs nothing extra.  A zone set too large to broadcast is joined on the same keys
by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.functions.geometry import covers, finite_point
from spacetile.operators.tiling import EqualGrid

# Zones times the tiles they lie on, up to which the zone side is broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def zone_boxes(zones: DataFrame) -> DataFrame:
    """Zones with four finite bounds as boxes: ``zone_id, xmin, ymin, xmax, ymax`` (lon is x)."""
    ok = finite_point("min_lon", "min_lat") & finite_point("max_lon", "max_lat")
    return zones.where(ok).select(
        "zone_id",
        F.least("min_lon", "max_lon").alias("xmin"), F.least("min_lat", "max_lat").alias("ymin"),
        F.greatest("min_lon", "max_lon").alias("xmax"), F.greatest("min_lat", "max_lat").alias("ymax"),
    )


def locate(
    points: DataFrame,
    boxes: DataFrame,
    key: str = "zone_id",
    side: int = 32,
    keep: tuple[str, ...] = (),
    how: str = "inner",
) -> DataFrame:
    """``point_id, *keep, <key>`` for every point and every box holding it (closed).

    ``points`` has ``point_id, x, y`` and the ``keep`` columns; ``boxes`` has
    ``<key>, xmin, ymin, xmax, ymax``.  With ``how="inner"`` points that no
    box holds produce no row; with ``how="left"`` they get one row with a NULL
    key.
    """
    e = boxes.agg(F.min("xmin"), F.max("xmax"), F.min("ymin"), F.max("ymax")).first()
    if e[0] is None:
        none = points.select("point_id", *keep, F.lit(None).cast(boxes.schema[key].dataType).alias(key))
        return none if how == "left" else none.limit(0)
    grid = EqualGrid(float(e[0]), float(e[1]), float(e[2]), float(e[3]), side, side)
    placed = grid.tile_boxes(boxes)
    if placed.count() <= MAX_BROADCAST_ROWS:
        placed = F.broadcast(placed)
    placed = placed.alias("z")
    inside = (
        (F.col("x") >= F.lit(grid.x0)) & (F.col("x") <= F.lit(grid.x1))
        & (F.col("y") >= F.lit(grid.y0)) & (F.col("y") <= F.lit(grid.y1))
    )
    # Points outside the zones' extent get no tile and so no candidate zone.
    tile = F.when(inside, grid.tile("x", "y")).alias("tile_id")
    pts = points.select("point_id", "x", "y", *keep, tile).alias("p")
    if how == "inner":
        pts = pts.where(F.col("tile_id").isNotNull())
    cond = (F.col("p.tile_id") == F.col("z.tile_id")) & covers(
        "p.x", "p.y", "z.xmin", "z.ymin", "z.xmax", "z.ymax"
    )
    return pts.join(placed, cond, how).select(
        "p.point_id", *[f"p.{c}" for c in keep], F.col(f"z.{key}").alias(key)
    )
