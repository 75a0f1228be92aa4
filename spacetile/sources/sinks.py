"""Writers for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_hotspots(ranked: DataFrame, path: str) -> None:
    """Write ranked hot spots as one headerless ``lat,lon,day_idx,z`` CSV file, best first.

    ``ranked`` is a top-k result (at most k rows), so one output partition is
    safe.  Earlier output at ``path`` is replaced.
    """
    (
        ranked.select("lat", "lon", "day_idx", "z")
        .coalesce(1)
        .sortWithinPartitions(F.desc("z"), "lat", "lon", "day_idx")
        .write.mode("overwrite")
        .option("header", "false")
        .csv(path)
    )


def read_hotspots(spark, path: str) -> DataFrame:
    """Read a hot-spot CSV written by :func:`write_hotspots`, keeping its order."""
    schema = "lat double, lon double, day_idx long, z double"
    return spark.read.schema(schema).csv(path)
