"""Range and nearest-neighbour searches over a point set.

Single searches are scans: a window is a filter of bare columns against
literals (pushed into the Parquet scan), and k nearest is an order-plus-limit
that Spark runs as a per-task top-k merged on the driver (at most k rows per
task).  Batches of logged requests are joins, planned on tiles like the
point-in-box join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetile.functions.geometry import Envelope, covers, distance
from spacetile.operators.join import DEFAULT_POINTS_PER_TASK, fitting_grid, salted_tile_join
from spacetile.operators.parts import balanced_parts, part_sides
from spacetile.operators.ranking import DEFAULT_ROWS_PER_TASK, rank_within
from spacetile.operators.tiling import tile_points
from spacetile.sources.storage import checkpoint

# The fixed query window and location of the range and kNN scripts, corners
# normalised: x in [32.99, 35.08], y in [-113.79, -109.73]; query point
# (35.08, -113.79) with k = 5.
QUERY_WINDOW = Envelope.from_corners(35.08, 32.99, -113.79, -109.73)
QUERY_POINT = (35.08, -113.79)
QUERY_K = 5


def range_query(points: DataFrame, window: Envelope = QUERY_WINDOW, strict: bool = False) -> DataFrame:
    """Points inside ``window`` (closed, or open with ``strict``)."""
    return points.where(window.contains("x", "y", strict=strict))


def range_count(points: DataFrame, window: Envelope = QUERY_WINDOW, strict: bool = False) -> DataFrame:
    """One row: ``n_points`` inside the window."""
    return range_query(points, window, strict).agg(F.count(F.lit(1)).cast("long").alias("n_points"))


def knn(points: DataFrame, qx: float, qy: float, k: int = QUERY_K) -> DataFrame:
    """The ``min(k, n)`` points nearest ``(qx, qy)``: ``rank, point_id, x, y, dist``.

    Ties on distance go to the lower ``point_id``, so the answer is unique.
    """
    d = points.select("point_id", "x", "y", distance("x", "y", qx, qy).alias("dist"))
    top = d.orderBy("dist", "point_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("dist", "point_id")).cast("int"))
    return ranked.select("rank", "point_id", "x", "y", "dist")


def batch_range_pairs(
    points: DataFrame,
    windows: DataFrame,
    grid=None,
    points_per_task: int = DEFAULT_POINTS_PER_TASK,
) -> DataFrame:
    """``request_id, point_id`` for every window and point inside it (closed).

    Windows are tiled like boxes and joined with the tiled points on
    ``(tile_id, salt)``.
    """
    pts = points.select("point_id", "x", "y")
    if grid is None:
        grid = fitting_grid(pts, windows)
    tiled = tile_points(pts, grid)
    probes = grid.tile_boxes(windows.select("request_id", "xmin", "ymin", "xmax", "ymax"))
    cond = covers("p.x", "p.y", "b.xmin", "b.ymin", "b.xmax", "b.ymax")
    joined = salted_tile_join(tiled, probes, cond, points_per_task)
    return joined.select(F.col("b.request_id").alias("request_id"), F.col("p.point_id").alias("point_id"))


def tile_summary(points_tiled: DataFrame) -> DataFrame:
    """Per non-empty tile: ``tile_id, n_points`` and the tight bounds of its points."""
    return points_tiled.groupBy("tile_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_points"),
        F.min("x").alias("xmin"),
        F.min("y").alias("ymin"),
        F.max("x").alias("xmax"),
        F.max("y").alias("ymax"),
    )


def _box_min_dist(qx, qy):
    dx = F.greatest(F.col("t.xmin") - qx, F.lit(0.0), qx - F.col("t.xmax"))
    dy = F.greatest(F.col("t.ymin") - qy, F.lit(0.0), qy - F.col("t.ymax"))
    return F.sqrt(dx * dx + dy * dy)


def _box_max_dist(qx, qy):
    dx = F.greatest(F.abs(qx - F.col("t.xmin")), F.abs(qx - F.col("t.xmax")))
    dy = F.greatest(F.abs(qy - F.col("t.ymin")), F.abs(qy - F.col("t.ymax")))
    return F.sqrt(dx * dx + dy * dy)


def tiles_near(tiles: DataFrame, requests: DataFrame, side: int, depth: int) -> DataFrame:
    """``request_id, qx, qy, k, r, tile_id``: the tiles that can hold one of a request's k nearest points.

    The search starts from one block that holds everything and looks into
    smaller ones, 4 x 4 to a block, ``depth`` times.  At each step a request's blocks,
    ordered by their farthest corner, are accumulated until they hold ``k``
    points; that distance ``r`` bounds the k-th neighbour, and blocks beyond
    it are left.  So a request never meets the tiles far from it.

    ``tile_id`` is column * ``side`` + row; both are below ``4 ** depth``.
    """
    side = F.lit(side)
    ix, iy = F.floor(F.col("tile_id") / side), F.col("tile_id") % side
    found = requests.select(
        "request_id", "qx", "qy", "k", F.lit(float("inf")).alias("r"), F.lit(0).cast("long").alias("tile_id")
    )
    by_request = Window.partitionBy("request_id")
    by_far = by_request.orderBy("far", "tile_id").rowsBetween(Window.unboundedPreceding, 0)
    for step in range(depth - 1, -1, -1):
        block = lambda bits: F.shiftright(ix, bits) * side + F.shiftright(iy, bits)
        blocks = tiles.groupBy(block(2 * step + 2).alias("outer"), block(2 * step).alias("inner")).agg(
            F.sum("n_points").alias("n_points"),
            F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
            F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
        )
        inside = found.alias("q").join(blocks.alias("t"), F.col("q.tile_id") == F.col("t.outer"))
        qx, qy = F.col("q.qx"), F.col("q.qy")
        measured = inside.select(
            "request_id", "qx", "qy", "k", "r", F.col("t.inner").alias("tile_id"), "n_points",
            _box_min_dist(qx, qy).alias("near"), _box_max_dist(qx, qy).alias("far"),
        ).withColumn("held", F.sum("n_points").over(by_far))
        enough = F.min(F.when(F.col("held") >= F.col("k"), F.col("far"))).over(by_request)
        found = (
            measured.withColumn("r", F.least("r", enough))  # least() passes over a null
            .where(F.col("near") <= F.col("r"))
            .select("request_id", "qx", "qy", "k", "r", "tile_id")
        )
    return found


def batch_knn(
    points: DataFrame,
    requests: DataFrame,
    target_per_tile: int = 100,
    points_per_task: int = DEFAULT_POINTS_PER_TASK,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """``request_id, rank, point_id, dist``: the ``min(k, n)`` nearest points of every request.

    1. Points are cut into parts of at most ``target_per_tile`` nearby points, so
       a request in a crowded area meets no more of them than one elsewhere.
    2. Each request finds the parts that can hold its neighbours, and a
       distance ``r`` that bounds the farthest of them (:func:`tiles_near`).
    3. Candidates join the points on the part, points farther than
       ``r`` are dropped, and the rest are ranked per request; a request with
       more candidates than ``rows_per_task`` is ranked in distance buckets
       spread over several tasks (:func:`rank_within`).
    """
    pts = points.select("point_id", "x", "y")
    sides, depth = part_sides(pts.count(), target_per_tile), 1
    while 4**depth < max(sides):
        depth += 1
    tiled = checkpoint(balanced_parts(pts, target_per_tile).withColumnRenamed("part_id", "tile_id"))
    cands = checkpoint(tiles_near(checkpoint(tile_summary(tiled)), requests, sides[1], depth))
    d = distance(F.col("p.x"), F.col("p.y"), F.col("b.qx"), F.col("b.qy"))
    joined = salted_tile_join(tiled, cands, F.lit(True), points_per_task)
    near = joined.select(
        F.col("b.request_id").alias("request_id"), F.col("b.k").alias("k"), F.col("b.r").alias("r"),
        F.col("p.point_id").alias("point_id"), d.alias("dist"),
    ).where(F.col("dist") <= F.col("r")).drop("r")
    ranked = rank_within(near, "request_id", ["dist", "point_id"], rows_per_task)
    return ranked.where(F.col("rank") <= F.col("k")).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "point_id", "dist"
    )
