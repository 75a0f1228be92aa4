"""Point-in-box joins.

A bare ``covers`` predicate has no equality key, so Spark can only plan it as
a nested loop.  The tiled strategies give both sides a ``tile_id``: a point
gets one tile and a box every tile it meets, and the join becomes an
equi-join on the tile with ``covers`` as the residual condition.  A point has
exactly one tile, so no pair is produced twice and no ``distinct`` is needed.

Busy tiles are split: a tile with more points, or more comparisons of points
with boxes, than one task should take gets several salt buckets.  The buckets
form a table: points are dealt over its rows and boxes over its columns, so each
point meets each box in one bucket and few copies of either are moved.  The
per-tile counts are small aggregates (bounded by the tile count).  The join keys
are then ``(tile_id, salt)``, so no task receives more than about the target
amount of any tile's work however skewed the data is.

Where only the number of matches is wanted, no pairs are made: the points of a
tile are indexed by both axes, and each box on the tile looks its number up
(:func:`covered_counts`).  Pairs grow with points times boxes, the numbers don't.
Lists of ids are made where a box meets all its points (:func:`group_matches`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.geometry import covers
from spacetile.operators.tiling import AdaptiveGrid, EqualGrid, Grid, tile_points
from spacetile.sources.storage import checkpoint

# Points of one tile handled by one task before the tile is split.
DEFAULT_POINTS_PER_TASK = 250_000
# Comparisons of points with boxes in one tile before it is split.
COMPARISONS_PER_TASK = 500_000
# Comparisons that are worth a task of their own, and those of one task where there is plenty of work.
COMPARISONS_PER_SMALL_TASK, COMPARISONS_PER_LARGE_TASK = 1_000_000, 1_000_000_000
# Points, and boxes, of one tile that one task takes as a whole.
INDEXED_PER_TASK = 500_000
# Points, and boxes, of which one task compares all with each other, and points compared with a box at once.
COMPARED_PER_TASK, COMPARED_AT_ONCE = 50_000, 10_000
# Boxes whose lists of points one task makes, and ids in lists that it holds at once.
LISTS_PER_TASK, IDS_AT_ONCE = 1_000, 4_000_000
# Halvings of the points' extent down to the smallest cells on which boxes meet the points of their lists.
FINEST_LEVEL = 6
# What moving a box to a tile costs, in comparisons of a point with a box.
BOX_COST = 8
# Tiles along an axis at the most: of an equal grid, and of an adaptive one, whose cuts are part of the query.
MOST_EQUAL, MOST_ADAPTIVE = 1 << 14, 8
# Largest box set joined by broadcast in the nested-loop baseline.
MAX_BROADCAST_BOXES = 2_000_000


def tile_salts(
    points_tiled: DataFrame,
    points_per_task: int = DEFAULT_POINTS_PER_TASK,
    probes_tiled: DataFrame | None = None,
) -> DataFrame:
    """``tile_id, n_points, salts`` for every tile with points, one row per tile.

    With ``probes_tiled``, only tiles that have probes too are listed, and the comparisons count as well.
    """
    stats = points_tiled.groupBy("tile_id").agg(F.count(F.lit(1)).alias("n_points"))
    work = F.col("n_points") / F.lit(points_per_task)
    if probes_tiled is not None:
        stats = stats.join(probes_tiled.groupBy("tile_id").agg(F.count(F.lit(1)).alias("n_probes")), "tile_id")
        # More buckets than points would be empty.
        compared = F.least("n_points", F.col("n_points") * F.col("n_probes") / F.lit(COMPARISONS_PER_TASK))
        work = F.greatest(work, compared)
    compared = F.col("n_points") * F.col("n_probes") if probes_tiled is not None else F.lit(0)
    return stats.select(
        "tile_id", "n_points", F.greatest(F.lit(1), F.ceil(work)).cast("int").alias("salts"), compared.alias("comparisons")
    )


def task_count(spark: SparkSession, comparisons: int) -> int:
    """Tasks for so many comparisons: small ones until the session's partitions are used up, then larger ones."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = math.ceil(comparisons / COMPARISONS_PER_SMALL_TASK)
    return max(1, min(small, max(usual, math.ceil(comparisons / COMPARISONS_PER_LARGE_TASK))))


def _dealt(points_tiled: DataFrame, probes_tiled: DataFrame, splits: DataFrame, how: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with the ``salt`` buckets in which they meet: ``splits`` has ``tile_id, rows, columns`` for the tiles to split."""
    splits = F.broadcast(splits)
    rows, columns = F.coalesce("rows", F.lit(1)), F.coalesce("columns", F.lit(1))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    row, column = F.pmod(F.xxhash64("point_id"), rows), F.pmod(F.xxhash64(*probes_tiled.columns), columns)
    pts = points_tiled.join(splits, "tile_id", how).withColumn("_n", numbers(columns)).withColumn("salt", row * columns + F.col("_n"))
    probes = probes_tiled.join(splits, "tile_id", how).withColumn("_n", numbers(rows)).withColumn("salt", F.col("_n") * columns + column)
    return pts.drop("_n", "rows", "columns"), probes.drop("_n", "rows", "columns")


def _tile_sizes(points_tiled: DataFrame, probes_tiled: DataFrame) -> DataFrame:
    """``tile_id, n_points, n_probes`` of the tiles that have both."""
    sizes = [side.groupBy("tile_id").agg(F.count(F.lit(1)).alias(n)) for side, n in ((points_tiled, "n_points"), (probes_tiled, "n_probes"))]
    return sizes[0].join(sizes[1], "tile_id")


def salted_tile_join(
    points_tiled: DataFrame,
    probes_tiled: DataFrame,
    condition,
    points_per_task: int = DEFAULT_POINTS_PER_TASK,
) -> DataFrame:
    """Join points with probe rows (boxes, windows) on ``(tile_id, salt)`` plus ``condition``.

    ``points_tiled`` has ``point_id, x, y, tile_id``; ``probes_tiled`` has a
    ``tile_id`` per row.  Counts per tile give the number of tasks: the rows may
    be few and the comparisons many, so their size alone would put them all in
    one task.  Tiles with more than a task's share of the comparisons are split.
    There are no more of them than tasks, so they are collected and broadcast.
    """
    spark = points_tiled.sparkSession
    compared = F.col("n_points") * F.col("n_probes")
    sizes = checkpoint(_tile_sizes(points_tiled, probes_tiled))
    comparisons = sizes.agg(F.coalesce(F.sum(compared), F.lit(0))).first()[0]
    tasks = task_count(spark, comparisons)
    share = F.lit(max(COMPARISONS_PER_TASK, comparisons // tasks))
    # As many rows and columns as copy the least; more rows than points, or columns than probes, would be empty.
    rows = F.ceil(F.sqrt(F.col("n_points") / F.col("n_probes") * F.greatest(F.lit(1.0), compared / share)))
    rows = F.least("n_points", F.greatest(F.lit(1), rows, F.ceil(F.col("n_points") / F.lit(points_per_task))))
    columns = F.least("n_probes", F.greatest(F.lit(1), F.ceil(compared / share / F.col("rows"))))
    busy = sizes.where((compared > share) | (F.col("n_points") > points_per_task)).withColumn("rows", rows).withColumn("columns", columns)
    split = [tuple(map(int, r)) for r in busy.select("tile_id", "rows", "columns").collect()]
    if split:
        pts, probes = _dealt(points_tiled, probes_tiled, spark.createDataFrame(split, "tile_id long, rows long, columns long"), "left")
    else:
        pts, probes = (side.withColumn("salt", F.lit(0)) for side in (points_tiled, probes_tiled))
    pts, probes = (side.repartition(tasks, "tile_id", "salt") for side in (pts, probes))
    # Sizes are estimated without the copies of a row on several tiles, so Spark would broadcast what is much too large.
    p = pts.hint("merge").alias("p")
    b = probes.alias("b")
    on = (F.col("p.tile_id") == F.col("b.tile_id")) & (F.col("p.salt") == F.col("b.salt")) & condition
    return p.join(b, on)


def count_inside(x: np.ndarray, y: np.ndarray, xmin: np.ndarray, ymin: np.ndarray, xmax: np.ndarray, ymax: np.ndarray) -> np.ndarray:
    """Number of the points ``x, y`` in each closed box.

    With the points in order of x, a box spans a stretch of them, of which those with a y in its range are counted: the
    places in the order of y are compared bit by bit, all boxes at once, with the points sorted by one bit at a time.
    """
    by_x, by_y = np.argsort(x, kind="stable"), np.argsort(y, kind="stable")
    place = np.empty(len(y), np.int64)
    place[by_y] = np.arange(len(y))
    place, xs, ys = place[by_x], x[by_x], y[by_y]
    found = np.zeros(len(xmin), np.int64)
    for bound, sign in ((np.searchsorted(ys, ymax, "right"), 1), (np.searchsorted(ys, ymin, "left"), -1)):
        start, end, left = np.searchsorted(xs, xmin, "left"), np.searchsorted(xs, xmax, "right"), place
        for bit in range(len(y).bit_length() - 1, -1, -1):
            high = (left >> bit & 1).astype(bool)
            low = np.concatenate([[0], np.cumsum(~high)])  # points without the bit before each place
            above = (bound >> bit & 1).astype(bool)
            found += sign * np.where(above, low[end] - low[start], 0)
            start, end = (np.where(above, low[-1] + at - low[at], low[at]) for at in (start, end))
            left = np.concatenate([left[~high], left[high]])
    return found


def on_tiles(points_tiled: DataFrame, boxes_tiled: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str, per_task: int = INDEXED_PER_TASK) -> DataFrame:
    """Rows that ``run`` returns for the points and boxes of each tile, or part of a crowded tile.

    Each point meets each box on its tile once.  The tiles' sizes are broadcast, so there should be few and large ones.
    """
    parts = lambda n: F.ceil(F.col(n) / F.lit(per_task))
    splits = _tile_sizes(points_tiled, boxes_tiled).select("tile_id", parts("n_points").alias("rows"), parts("n_probes").alias("columns"))
    # Tiles read from folder names are of another type, and equal numbers of different types are dealt to different tasks.
    sides = (side.withColumn("tile_id", F.col("tile_id").cast("long")) for side in _dealt(points_tiled, boxes_tiled, splits, "inner"))
    pts, boxes = (side.groupBy("tile_id", "salt") for side in sides)
    return pts.cogroup(boxes).applyInArrow(run, schema)


def covered_counts(points_tiled: DataFrame, boxes_tiled: DataFrame, key: str, per_task: int = INDEXED_PER_TASK) -> DataFrame:
    """``key, n_points``: the number of points in the boxes of each key, for keys with any.

    ``points_tiled`` has ``point_id, x, y, tile_id`` and ``boxes_tiled`` the key, ``xmin, ymin, xmax, ymax`` and a
    ``tile_id`` for each tile that a box meets.
    """

    def count(points: pa.Table, boxes: pa.Table) -> pa.Table:
        columns = [t[c].to_numpy() for t, names in ((points, ("x", "y")), (boxes, ("xmin", "ymin", "xmax", "ymax"))) for c in names]
        return pa.table({key: boxes[key], "n": pa.array(count_inside(*columns))})

    found = on_tiles(points_tiled, boxes_tiled, count, f"{key} {boxes_tiled.schema[key].dataType.simpleString()}, n long", per_task)
    return found.where("n > 0").groupBy(key).agg(F.sum("n").alias("n_points"))


def _pairs(boxes_tiled: DataFrame, points_tiled: DataFrame, strict: bool) -> DataFrame:
    cond = covers("p.x", "p.y", "b.xmin", "b.ymin", "b.xmax", "b.ymax", strict=strict)
    joined = salted_tile_join(points_tiled, boxes_tiled, cond)
    return joined.select(F.col("b.rect_id").alias("rect_id"), F.col("p.point_id").alias("point_id"))


def join_on_grid(points: DataFrame, boxes: DataFrame, grid: Grid, strict: bool = False) -> DataFrame:
    """``rect_id, point_id`` pairs on a given grid."""
    pts = tile_points(points.select("point_id", "x", "y"), grid)
    bxs = grid.tile_boxes(boxes.select("rect_id", "xmin", "ymin", "xmax", "ymax"))
    return _pairs(bxs, pts, strict)


def spatial_join(
    points: DataFrame,
    boxes: DataFrame,
    strategy: str = "adaptive",
    nx: int | None = None,
    ny: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """All ``(rect_id, point_id)`` pairs where the box covers the point.

    ``points`` are clean ``point_id, x, y``; ``boxes`` are clean, normalised
    ``rect_id, xmin, ymin, xmax, ymax``.  Strategies: ``grid`` (equal tiles
    over the points' extent), ``adaptive`` (density-following tiles) and
    ``cartesian`` (every point against every box, the reference answer).
    ``nx`` and ``ny`` are the numbers of tiles along the axes, by default as
    many as make the join cheapest.
    """
    if strategy == "cartesian":
        return cartesian_join(points, boxes, strict)
    if strategy not in ("grid", "adaptive"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    if nx and ny and strategy == "adaptive":
        return join_on_grid(points, boxes, AdaptiveGrid.over(points, nx, ny), strict)
    grid: Grid = fitting_grid(points, boxes, MOST_EQUAL if strategy == "grid" else MOST_ADAPTIVE)
    if nx or ny:
        grid = replace(grid, nx=nx or grid.nx, ny=ny or grid.ny)
    if strategy == "adaptive":
        grid = AdaptiveGrid.over(points, grid.nx, grid.ny)
    return join_on_grid(points, boxes, grid, strict)


def spatial_counts(points: DataFrame, boxes: DataFrame, strategy: str = "adaptive", key: str = "rect_id") -> DataFrame:
    """``key, n_points``: the number of pairs that :func:`spatial_join` finds for each box, or for boxes with the same key; keys without any are absent.

    Strategies are ``grid`` and ``adaptive``.
    """
    if strategy not in ("grid", "adaptive"):
        raise ValueError(f"unknown counting strategy {strategy!r}")
    side = MOST_ADAPTIVE
    if strategy == "grid":
        n = points.count()
        while side * side * INDEXED_PER_TASK < n:
            side *= 2
    grid: Grid = (AdaptiveGrid if strategy == "adaptive" else EqualGrid).over(points, side, side)
    return covered_counts(tile_points(points.select("point_id", "x", "y"), grid), grid.tile_boxes(boxes.select(key, "xmin", "ymin", "xmax", "ymax")), key)


def fitting_grid(points: DataFrame, boxes: DataFrame, most: int = MOST_EQUAL) -> EqualGrid:
    """Equal tiles over the points' extent, as many as make their join with the boxes cheapest.

    Smaller tiles spare comparisons but each box lies on more of them.  The number and extent of the points and
    the summed widths, heights and sizes of the boxes tell both costs for any number of tiles.
    """
    n, x0, x1, y0, y1 = points.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if not n:
        return EqualGrid(0.0, 0.0, 0.0, 0.0, 1, 1)
    share = lambda c, lo, hi: (F.least(f"{c}max", F.lit(hi)) - F.greatest(f"{c}min", F.lit(lo))) / F.lit(hi - lo or 1.0)
    met = boxes.select(share("x", x0, x1).alias("w"), share("y", y0, y1).alias("h")).where("w >= 0 AND h >= 0")
    number, width, height, size = (v or 0 for v in met.agg(F.count(F.lit(1)), F.sum("w"), F.sum("h"), F.sum(F.col("w") * F.col("h"))).first())
    placed = lambda side: number + side * (width + height) + side * side * size
    sides = [1 << k for k in range(most.bit_length())]
    side = min(sides, key=lambda side: placed(side) * (BOX_COST + n / side**2))
    return EqualGrid(float(x0), float(x1), float(y0), float(y1), side, side)


def cartesian_join(points: DataFrame, boxes: DataFrame, strict: bool = False) -> DataFrame:
    """Nested-loop baseline: test every point against every box.

    This is the quadratic strategy the tiled joins are measured against.  The
    box side is broadcast only after counting it; beyond the bound Spark runs
    the same predicate as a shuffled nested loop.
    """
    b = boxes.select("rect_id", "xmin", "ymin", "xmax", "ymax").alias("b")
    if boxes.count() <= MAX_BROADCAST_BOXES:
        b = F.broadcast(b)
    p = points.select("point_id", "x", "y").alias("p")
    cond = covers("p.x", "p.y", "b.xmin", "b.ymin", "b.xmax", "b.ymax", strict=strict)
    return p.join(b, cond).select("b.rect_id", "p.point_id")


def cartesian_counts(points: DataFrame, boxes: DataFrame, per_task: int = COMPARED_PER_TASK) -> DataFrame:
    """``rect_id, n_points`` for each box with points, by testing every point against every box.

    Both sides are dealt over a table of tasks, and each task compares its points with its boxes one by one.
    """

    def compare(points: pa.Table, boxes: pa.Table) -> pa.Table:
        x, y = points["x"].to_numpy(), points["y"].to_numpy()
        n = np.zeros(len(boxes), np.int64)
        bounds = list(zip(*(boxes[c].to_numpy() for c in ("xmin", "ymin", "xmax", "ymax"))))
        for start in range(0, len(x), COMPARED_AT_ONCE):
            px, py = x[start : start + COMPARED_AT_ONCE], y[start : start + COMPARED_AT_ONCE]
            for i, (xmin, ymin, xmax, ymax) in enumerate(bounds):
                n[i] += np.count_nonzero((px >= xmin) & (px <= xmax) & (py >= ymin) & (py <= ymax))
        return pa.table({"rect_id": boxes["rect_id"], "n": pa.array(n)})

    sides = (points.select("point_id", "x", "y"), boxes.select("rect_id", "xmin", "ymin", "xmax", "ymax"))
    found = on_tiles(*(side.withColumn("tile_id", F.lit(0).cast("long")) for side in sides), compare, "rect_id long, n long", per_task)
    return found.where("n > 0").groupBy("rect_id").agg(F.sum("n").alias("n_points"))


def join_counts(pairs: DataFrame) -> DataFrame:
    """One row: ``n_pairs`` and ``n_boxes`` (distinct boxes with at least one pair)."""
    return pairs.agg(
        F.count(F.lit(1)).cast("long").alias("n_pairs"),
        F.count_distinct("rect_id").cast("long").alias("n_boxes"),
    )


def _reach(boxes: DataFrame, extent: EqualGrid) -> DataFrame:
    """``rect_id, boxes, cell``: each id with its boxes, on the smallest cell from which they reach no farther than the next one.

    A cell of the lower left corner is numbered by level, column and row; level ``n`` has ``2 ** n`` cells along an axis.
    """
    held = boxes.groupBy("rect_id").agg(
        F.collect_list(F.struct("xmin", "ymin", "xmax", "ymax")).alias("boxes"),
        F.greatest(F.min("xmin"), F.lit(extent.x0)).alias("xmin"), F.greatest(F.min("ymin"), F.lit(extent.y0)).alias("ymin"),
        F.least(F.max("xmax"), F.lit(extent.x1)).alias("xmax"), F.least(F.max("ymax"), F.lit(extent.y1)).alias("ymax"),
    ).where("xmin <= xmax AND ymin <= ymax")
    found = F.lit(None).cast("long")
    for level in range(FINEST_LEVEL + 1):
        grid = replace(extent, nx=1 << level, ny=1 << level)
        ix, iy = grid.ix(F.col("xmin")), grid.iy(F.col("ymin"))
        near = (grid.ix(F.col("xmax")) - ix <= 1) & (grid.iy(F.col("ymax")) - iy <= 1)
        found = F.when(near, _cell(level, ix, iy)).otherwise(found)
    return held.select("rect_id", "boxes", found.alias("cell"))


def _cell(level: int, ix: Column, iy: Column) -> Column:
    side = F.lit(2 << FINEST_LEVEL)
    return (F.lit(level) * side + ix + 1) * side + iy + 1


def group_matches(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """``rect_id, n_points, point_ids`` (sorted ids) for every box with a match.

    Pairs grow with points times boxes, so none are moved: each box meets all points around it in one task, which makes
    its list.  Large boxes lie on large cells and small ones on small cells, and a point is copied to the cells whose
    boxes may reach it.  The id list of one box is as long as its number of matches; use :func:`spatial_counts` when
    only the numbers are needed.
    """
    extent = EqualGrid.over(points)
    held = _reach(boxes, extent)
    parts = checkpoint(held.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(LISTS_PER_TASK)).alias("parts")))
    groups = parts.agg(F.coalesce(F.sum("parts"), F.lit(0))).first()[0]
    cells = []
    for level in range(FINEST_LEVEL + 1):
        grid = replace(extent, nx=1 << level, ny=1 << level)
        cells += [_cell(level, grid.ix(F.col("x")) - i, grid.iy(F.col("y")) - j) for i in (0, 1) for j in (0, 1)]
    near = points.select("point_id", "x", "y", F.explode(F.array(*cells)).alias("cell")).join(F.broadcast(parts), "cell")
    near = near.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "point_id", "x", "y")
    dealt = held.join(F.broadcast(parts), "cell").select("cell", F.pmod(F.xxhash64("rect_id"), "parts").alias("part"), "rect_id", "boxes")

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        is_box = rows["boxes"].is_valid()
        own, around = rows.filter(is_box), rows.filter(pc.invert(is_box)).sort_by("x")
        x, y, named = around["x"].to_numpy(), around["y"].to_numpy(), around["point_id"].is_valid().to_numpy()
        ids = around["point_id"].fill_null(0).to_numpy()
        keys, numbers, found = [], [], []

        def batch() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids_of = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            return pa.record_batch({"rect_id": pa.array(keys, rows["rect_id"].type), "n_points": pa.array(numbers, pa.int64()), "point_ids": ids_of})

        for key, several in zip(own["rect_id"].to_pylist(), own["boxes"].to_pylist()):
            inside = []
            for box in several:
                start, end = np.searchsorted(x, box["xmin"], "left"), np.searchsorted(x, box["xmax"], "right")
                inside.append(start + np.flatnonzero((y[start:end] >= box["ymin"]) & (y[start:end] <= box["ymax"])))
            inside = np.concatenate(inside)
            if len(inside):
                keys.append(key)
                numbers.append(len(inside))
                found.append(np.sort(ids[inside[named[inside]]]))
            if sum(numbers) >= IDS_AT_ONCE:
                yield batch()
                keys, numbers, found = [], [], []
        if keys:
            yield batch()

    tasks = max(1, min(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), groups))
    met = near.unionByName(dealt, allowMissingColumns=True).repartition(tasks, "cell", "part")
    kind = boxes.schema["rect_id"].dataType.simpleString()
    return met.groupBy("cell", "part").applyInArrow(lists, f"rect_id {kind}, n_points long, point_ids array<long>")


def total_counts(counts: DataFrame) -> DataFrame:
    """:func:`join_counts` from the number of points of each box that has any."""
    return counts.agg(F.coalesce(F.sum("n_points"), F.lit(0)).cast("long").alias("n_pairs"), F.count(F.lit(1)).cast("long").alias("n_boxes"))


def with_zeros(counts: DataFrame, probes: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``n_points`` of ``counts`` for every probe row, 0 for probes without any."""
    return probes.select(key, *keep).join(counts, key, "left").select(
        key, *keep, F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")
    )
