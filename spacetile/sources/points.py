"""Point, box and search-request sets.

Points are ``(point_id, x, y)`` and boxes ``(rect_id, xmin, ymin, xmax, ymax)``
with ordered bounds.  Rows with a missing, NaN or infinite coordinate can never
match anything, so the loaders drop them once, up front; that filter is pushed
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.functions.geometry import finite, finite_point, normalise_box


def clean_points(landmarks: DataFrame, x: str = "x", y: str = "y", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid points: ``point_id, x, y`` plus ``keep`` columns; coincident points stay separate."""
    return landmarks.where(finite_point(x, y)).select(
        "point_id", F.col(x).alias("x"), F.col(y).alias("y"), *keep
    )


def clean_boxes(boxes: DataFrame, keep: tuple[str, ...] = ("zcta",)) -> DataFrame:
    """Valid boxes normalised to ``xmin <= xmax`` and ``ymin <= ymax``.

    Zero-width and zero-height boxes are kept; a box with any missing or
    non-finite corner is dropped.
    """
    ok = finite("x1") & finite("y1") & finite("x2") & finite("y2")
    return boxes.where(ok).select("rect_id", *keep, *normalise_box())


def range_windows(requests: DataFrame) -> DataFrame:
    """Windows of logged range requests with four finite corners, bounds ordered."""
    ok = (F.col("kind") == "range") & finite("x1") & finite("y1") & finite("x2") & finite("y2")
    return requests.where(ok).select("request_id", *normalise_box())


def knn_requests(requests: DataFrame) -> DataFrame:
    """Logged nearest-neighbour requests with a finite location and ``k >= 1``."""
    ok = (F.col("kind") == "knn") & finite("x1") & finite("y1") & (F.col("k") >= 1)
    return requests.where(F.coalesce(ok, F.lit(False))).select(
        "request_id", F.col("x1").alias("qx"), F.col("y1").alias("qy"), F.col("k").cast("long").alias("k")
    )
