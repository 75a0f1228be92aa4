"""Space-time cube geometry: which cell a trip falls in and what a cell is called.

A cube covers a latitude/longitude rectangle cut into square cells of ``step``
degrees, times a run of one-day slots.  The default is the classic taxi study
area: latitude 40.50 to 40.90, longitude -74.25 to -73.70, 0.01 degree cells and
31 day slots, which gives 40 x 55 x 31 = 68,200 cells.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CubeSpec:
    """Bounds, cell size and day slots of a space-time cube.

    ``start_date`` None folds months together: the slot is the day of month
    minus one.  With a start date the slot is the number of calendar days since
    that date, and pickups outside ``[0, days)`` are dropped.
    """

    lat_min: float = 40.50
    lat_max: float = 40.90
    lon_min: float = -74.25
    lon_max: float = -73.70
    step: float = 0.01
    days: int = 31
    start_date: dt.date | None = None

    @property
    def n_lat(self) -> int:
        # The small epsilon absorbs the rounding of the span: 40.90 - 40.50
        # is 0.3999999999999986, so 0.01 cells give 40 and 0.005 cells 80.
        return max(1, math.ceil((self.lat_max - self.lat_min) / self.step - 1e-9))

    @property
    def n_lon(self) -> int:
        return max(1, math.ceil((self.lon_max - self.lon_min) / self.step - 1e-9))

    @property
    def n_cells(self) -> int:
        return self.n_lat * self.n_lon * self.days

    @property
    def scale(self) -> int | None:
        """Cells per degree when it is a whole number (100 for 0.01 degrees)."""
        s = round(1.0 / self.step)
        return s if abs(s * self.step - 1.0) < 1e-9 else None

    def in_area(self, lat: str | Column, lon: str | Column) -> Column:
        """Closed study-area test on bare columns, so the scan can prune on it."""
        lat = F.col(lat) if isinstance(lat, str) else lat
        lon = F.col(lon) if isinstance(lon, str) else lon
        return (
            (lat >= F.lit(self.lat_min)) & (lat <= F.lit(self.lat_max))
            & (lon >= F.lit(self.lon_min)) & (lon <= F.lit(self.lon_max))
        )


def _axis_index(c: Column, lo: float, step: float, n: int) -> Column:
    # Subtract, divide, then floor, all in doubles: this order decides on
    # which side of a cell edge a value such as 40.76 lands.
    return F.least(F.lit(n - 1).cast("long"), F.floor((c - F.lit(lo)) / F.lit(step)))


def day_slot(ts: str | Column, spec: CubeSpec) -> Column:
    """Day slot of a wall-clock timestamp under ``spec``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if spec.start_date is None:
        return (F.dayofmonth(ts) - F.lit(1)).cast("long")
    return F.datediff(F.to_date(ts), F.lit(spec.start_date)).cast("long")


def cell_columns(lat: str | Column, lon: str | Column, ts: str | Column, spec: CubeSpec) -> list[Column]:
    """``lat_idx, lon_idx, day_idx`` of a point in the study area."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return [
        _axis_index(lat, spec.lat_min, spec.step, spec.n_lat).alias("lat_idx"),
        _axis_index(lon, spec.lon_min, spec.step, spec.n_lon).alias("lon_idx"),
        day_slot(ts, spec).alias("day_idx"),
    ]


def cell_corner(spec: CubeSpec) -> list[Column]:
    """``lat, lon`` of a cell's south-west corner, from ``lat_idx, lon_idx``.

    When the cell size is 1/scale degrees the corner is an integer divided by
    the scale (``(lat_idx + 4050) / 100``), which prints as the nearest double
    (40.75, -74.0) instead of carrying the noise of ``min + idx * step``.
    """
    s = spec.scale
    if s is None:
        return [
            (F.lit(spec.lat_min) + F.col("lat_idx") * F.lit(spec.step)).alias("lat"),
            (F.lit(spec.lon_min) + F.col("lon_idx") * F.lit(spec.step)).alias("lon"),
        ]
    lat0 = round(spec.lat_min * s)
    lon0 = round(spec.lon_min * s)
    return [
        ((F.col("lat_idx") + F.lit(lat0)).cast("double") / F.lit(float(s))).alias("lat"),
        ((F.col("lon_idx") + F.lit(lon0)).cast("double") / F.lit(float(s))).alias("lon"),
    ]
