"""Spatial tiling of points and boxes.

A grid maps every point to exactly one ``tile_id`` and every box to each tile
it meets, using one monotone tile function per axis, so a box that covers a
point always shares the point's tile.  Two grids are offered:

* :class:`EqualGrid` cuts the points' extent into equal-size tiles;
* :class:`AdaptiveGrid` follows density: x slabs of equal count, then y rows
  of equal count within each slab (sort-tile-recursive cuts from approximate
  quantiles).

Only the grid itself (extent or cut values, bounded by the tile count) is
brought to the driver; tiling the rows is a projection on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantile accuracy for adaptive cuts: rank error about n / 10,000.
QUANTILE_ACCURACY = 10_000


def _pick(c: Column, cuts: Sequence[float], leaf: Callable[[int], Column]) -> Column:
    """``leaf(i)`` for the number ``i`` of sorted cuts at or below ``c``, found by halving."""

    def between(lo: int, hi: int) -> Column:
        if lo == hi:
            return leaf(lo)
        mid = (lo + hi) // 2
        return F.when(c >= F.lit(cuts[mid]), between(mid + 1, hi)).otherwise(between(lo, mid))

    return between(0, len(cuts))


def _bucket(c: Column, cuts: Sequence[float]) -> Column:
    """Number of cuts at or below ``c``: a monotone bucket index in ``[0, len(cuts)]``."""
    return _pick(c, cuts, lambda i: F.lit(i).cast("long"))


@dataclass(frozen=True)
class EqualGrid:
    """``nx`` x ``ny`` equal tiles over ``[x0, x1] x [y0, y1]``.

    ``ix = least(nx - 1, floor((x - x0) / ((x1 - x0) / nx)))``, or 0 when the
    extent has no width; likewise ``iy``; ``tile_id = ix * ny + iy``.
    """

    x0: float
    x1: float
    y0: float
    y1: float
    nx: int = 8
    ny: int = 8

    @classmethod
    def over(cls, points: DataFrame, nx: int = 8, ny: int = 8) -> "EqualGrid":
        """Grid over the extent of ``points`` (one small aggregate)."""
        e = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
        if e[0] is None:
            return cls(0.0, 0.0, 0.0, 0.0, nx, ny)
        return cls(float(e[0]), float(e[1]), float(e[2]), float(e[3]), nx, ny)

    @property
    def n_tiles(self) -> int:
        return self.nx * self.ny

    def _axis(self, c: Column, lo: float, hi: float, n: int) -> Column:
        if hi == lo:
            return F.lit(0).cast("long")
        width = (hi - lo) / n
        return F.least(F.lit(n - 1).cast("long"), F.floor((c - F.lit(lo)) / F.lit(width)))

    def ix(self, x: Column) -> Column:
        return self._axis(x, self.x0, self.x1, self.nx)

    def iy(self, y: Column) -> Column:
        return self._axis(y, self.y0, self.y1, self.ny)

    def tile(self, x: str | Column = "x", y: str | Column = "y") -> Column:
        x = F.col(x) if isinstance(x, str) else x
        y = F.col(y) if isinstance(y, str) else y
        return (self.ix(x) * F.lit(self.ny) + self.iy(y)).alias("tile_id")

    def tile_boxes(self, boxes: DataFrame) -> DataFrame:
        """One row per box and tile it meets; boxes wholly outside the extent are dropped."""
        inside = (
            (F.col("xmax") >= F.lit(self.x0)) & (F.col("xmin") <= F.lit(self.x1))
            & (F.col("ymax") >= F.lit(self.y0)) & (F.col("ymin") <= F.lit(self.y1))
        )
        lo_x = self.ix(F.greatest("xmin", F.lit(self.x0)))
        hi_x = self.ix(F.least("xmax", F.lit(self.x1)))
        lo_y = self.iy(F.greatest("ymin", F.lit(self.y0)))
        hi_y = self.iy(F.least("ymax", F.lit(self.y1)))
        spread = boxes.where(inside).select(
            "*",
            F.explode(F.sequence(lo_x, hi_x)).alias("_ix"),
        ).select("*", F.explode(F.sequence(lo_y, hi_y)).alias("_iy"))
        return spread.withColumn("tile_id", F.col("_ix") * F.lit(self.ny) + F.col("_iy")).drop("_ix", "_iy")


@dataclass(frozen=True)
class AdaptiveGrid:
    """Density-following tiles: ``x_cuts`` split slabs, ``y_cuts[s]`` split the rows of slab ``s``.

    ``slab = number of x cuts <= x`` and ``row = number of slab cuts <= y``;
    ``tile_id = slab * rows + row`` with ``rows`` the most rows any slab can
    have.  Outer tiles are unbounded, so every point and box has a tile.
    """

    x_cuts: tuple[float, ...]
    y_cuts: tuple[tuple[float, ...], ...]
    rows: int

    @classmethod
    def over(cls, points: DataFrame, slabs: int = 8, rows: int = 8) -> "AdaptiveGrid":
        """Cuts from approximate quantiles: one pass for x, one grouped pass for y per slab."""
        probs_x = [i / slabs for i in range(1, slabs)]
        probs_y = [i / rows for i in range(1, rows)]
        x_cuts: tuple[float, ...] = ()
        if probs_x:
            row = points.agg(F.percentile_approx("x", probs_x, QUANTILE_ACCURACY).alias("q")).first()
            x_cuts = tuple(sorted(float(v) for v in (row["q"] or [])))
        found: dict[int, tuple[float, ...]] = {}
        if probs_y:
            slabbed = points.select(_bucket(F.col("x"), list(x_cuts)).alias("slab"), "y")
            per = slabbed.groupBy("slab").agg(
                F.percentile_approx("y", probs_y, QUANTILE_ACCURACY).alias("q")
            ).collect()
            found = {int(r["slab"]): tuple(sorted(float(v) for v in (r["q"] or []))) for r in per}
        y_cuts = tuple(found.get(s, ()) for s in range(len(x_cuts) + 1))
        return cls(x_cuts, y_cuts, rows)

    @property
    def n_tiles(self) -> int:
        return (len(self.x_cuts) + 1) * self.rows

    def slab(self, x: Column) -> Column:
        return _bucket(x, list(self.x_cuts))

    def row(self, slab: Column, y: Column) -> Column:
        return _pick(slab, range(1, len(self.y_cuts)), lambda s: _bucket(y, self.y_cuts[s]))

    def tile(self, x: str | Column = "x", y: str | Column = "y") -> Column:
        x = F.col(x) if isinstance(x, str) else x
        y = F.col(y) if isinstance(y, str) else y
        first = lambda s: F.lit(s * self.rows).cast("long")
        return _pick(x, self.x_cuts, lambda s: first(s) + _bucket(y, self.y_cuts[s])).alias("tile_id")

    def tile_boxes(self, boxes: DataFrame) -> DataFrame:
        """One row per box and tile it meets: slabs from ``xmin`` to ``xmax``, then rows per slab."""
        spread = boxes.select(
            "*", F.explode(F.sequence(self.slab(F.col("xmin")), self.slab(F.col("xmax")))).alias("_s")
        )
        s = F.col("_s")
        spread = spread.select(
            "*", F.explode(F.sequence(self.row(s, F.col("ymin")), self.row(s, F.col("ymax")))).alias("_r")
        )
        return spread.withColumn("tile_id", s * F.lit(self.rows) + F.col("_r")).drop("_s", "_r")


Grid = EqualGrid | AdaptiveGrid


def tile_points(points: DataFrame, grid: Grid) -> DataFrame:
    """Add ``tile_id`` to every point."""
    return points.withColumn("tile_id", grid.tile("x", "y"))
