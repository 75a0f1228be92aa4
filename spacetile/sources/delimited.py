"""Points and boxes from delimited text.

A record holds its coordinates in neighbouring columns, the first at a position
that the caller names, and other attributes around them. Records whose
coordinates are not all finite numbers can match nothing: they are dropped, or
with ``strict`` refused together with the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.functions.geometry import is_finite, normalise_box
from spacetile.sources.trips import DECIMAL

# Stands for a quoted empty text while reading, because an unquoted one is null.
_EMPTY = "\x01"
_QUOTES = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_delimited(rows: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write rows without a header so that :func:`read_points_text` and :func:`read_boxes_text` get every value back."""
    rows.write.csv(path, sep=delimiter, header=False, emptyValue='""', **_QUOTES)


def _records(
    spark: SparkSession, path: str, names: tuple[str, ...], first: int, kept: str, delimiter: str, strict: bool
) -> DataFrame:
    """Records with numbers called ``names`` from column ``first`` on and the others typed by ``kept``."""
    others = spark.createDataFrame([], kept).schema if kept else []
    fields = [(f.name, f.dataType) for f in others]
    columns = [*[n for n, _ in fields[:first]], *names, *[n for n, _ in fields[first:]]]
    schema = ", ".join(f"`{c}` string" for c in columns)
    text = spark.read.csv(path, schema=schema, sep=delimiter, header=False, multiLine=True, emptyValue=_EMPTY, **_QUOTES)
    numbers = [F.when(F.trim(n).rlike(DECIMAL), F.col(n)).try_cast("double").alias(n) for n in names]
    rest = [F.when(F.col(n) == _EMPTY, "").otherwise(F.col(n)).try_cast(kind).alias(n) for n, kind in fields]
    typed = text.select(*numbers, *rest)
    usable: Column = F.lit(True)
    for n in names:
        usable = usable & is_finite(n)
    if strict and (bad := typed.where(~usable).count()):
        raise ValueError(f"{bad} records of {path} have unusable coordinates")
    return typed.where(usable)


def read_points_text(
    spark: SparkSession,
    path: str,
    first: int = 0,
    kept: str = "point_id long, kind string, name string",
    delimiter: str = ",",
    strict: bool = False,
) -> DataFrame:
    """``x, y`` and the ``kept`` columns (a schema, in the order of the file) of each usable record."""
    return _records(spark, path, ("x", "y"), first, kept, delimiter, strict)


def read_boxes_text(
    spark: SparkSession,
    path: str,
    first: int = 0,
    kept: str = "rect_id long, zcta string",
    delimiter: str = ",",
    strict: bool = False,
) -> DataFrame:
    """The ``kept`` columns and ``xmin, ymin, xmax, ymax`` of each usable record ``x1, y1, x2, y2``."""
    records = _records(spark, path, ("x1", "y1", "x2", "y2"), first, kept, delimiter, strict)
    return records.select(*[c for c in records.columns if c not in ("x1", "y1", "x2", "y2")], *normalise_box())
