"""Planar geometry as Spark column expressions.

Points are two double columns and boxes four.  Coordinates are treated as a
plane (degrees, no projection).  All predicates are written as comparisons of
bare columns with literals or other columns, so Catalyst can push them into
Parquet scans and keep them inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """Filter predicate: ``c`` is a finite number.

    Spark orders NaN above every number, so the two strict comparisons reject
    NaN as well as both infinities, and NULL compares to NULL, which a filter
    drops.  Plain comparisons with literals reach the Parquet scan as pushed
    filters.
    """
    c = _col(c)
    return (c > F.lit(-INF)) & (c < F.lit(INF))


def is_finite(c: str | Column) -> Column:
    """Boolean value of :func:`finite` with NULL mapped to false, for use outside filters."""
    return F.coalesce(finite(c), F.lit(False))


def finite_point(x: str | Column = "x", y: str | Column = "y") -> Column:
    """Both coordinates usable."""
    return finite(x) & finite(y)


@dataclass(frozen=True)
class Envelope:
    """A closed axis-aligned box with ordered bounds."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @classmethod
    def from_corners(cls, x1: float, x2: float, y1: float, y2: float) -> "Envelope":
        """Box from two corners given in either order on each axis."""
        return cls(min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2))

    def contains(self, x: str | Column = "x", y: str | Column = "y", strict: bool = False) -> Column:
        """Point-in-window predicate against literal bounds (pushable to Parquet)."""
        x, y = _col(x), _col(y)
        if strict:
            return (
                (x > F.lit(self.xmin)) & (x < F.lit(self.xmax))
                & (y > F.lit(self.ymin)) & (y < F.lit(self.ymax))
            )
        return (
            (x >= F.lit(self.xmin)) & (x <= F.lit(self.xmax))
            & (y >= F.lit(self.ymin)) & (y <= F.lit(self.ymax))
        )


def normalise_box(x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2") -> list[Column]:
    """``xmin, ymin, xmax, ymax`` columns from two corners in either order."""
    return [
        F.least(F.col(x1), F.col(x2)).alias("xmin"),
        F.least(F.col(y1), F.col(y2)).alias("ymin"),
        F.greatest(F.col(x1), F.col(x2)).alias("xmax"),
        F.greatest(F.col(y1), F.col(y2)).alias("ymax"),
    ]


def covers(
    x: str | Column = "x",
    y: str | Column = "y",
    xmin: str | Column = "xmin",
    ymin: str | Column = "ymin",
    xmax: str | Column = "xmax",
    ymax: str | Column = "ymax",
    strict: bool = False,
) -> Column:
    """Box-covers-point predicate between columns; closed unless ``strict``."""
    x, y = _col(x), _col(y)
    xmin, ymin, xmax, ymax = _col(xmin), _col(ymin), _col(xmax), _col(ymax)
    if strict:
        return (x > xmin) & (x < xmax) & (y > ymin) & (y < ymax)
    return (x >= xmin) & (x <= xmax) & (y >= ymin) & (y <= ymax)


def squared_distance(x: str | Column, y: str | Column, qx: str | Column | float, qy: str | Column | float) -> Column:
    """Squared planar distance; monotone in the distance, cheaper to order by."""
    qx = qx if isinstance(qx, Column) else (F.col(qx) if isinstance(qx, str) else F.lit(qx))
    qy = qy if isinstance(qy, Column) else (F.col(qy) if isinstance(qy, str) else F.lit(qy))
    dx = _col(x) - qx
    dy = _col(y) - qy
    return dx * dx + dy * dy


def distance(x: str | Column, y: str | Column, qx: str | Column | float, qy: str | Column | float) -> Column:
    """Planar (Euclidean) distance between a point and a query location."""
    return F.sqrt(squared_distance(x, y, qx, qy))
