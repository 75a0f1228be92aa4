"""Space-time cube and the Getis-Ord Gi* hot-spot statistic.

Trips are binned into ``lat_idx, lon_idx, day_idx`` cells and counted.  Only
the counting touches trip-sized data; everything after it works on the cube,
whose size is fixed by the :class:`CubeSpec` (68,200 cells by default), not by
the data.  That bound is what makes it safe to broadcast the sparse cube and
to collect its two moments to the driver.

Gi* with binary weights over the 3 x 3 x 3 block around a cell (the cell
included, no wrap-around), for a cell with block size ``W`` and block sum
``L``, over all ``N`` cells with mean ``m`` and population deviation ``S``::

    z = (L - m * W) / (sqrt((N * W - W^2) / (N - 1)) * S)

Empty cells count in the moments and are scored too; ``z`` is NULL when the
denominator is 0 (no trips, or every cell equal).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spacetile.functions.cells import CubeSpec, cell_columns
from spacetile.sources.storage import checkpoint

CELL = ["lat_idx", "lon_idx", "day_idx"]
# Largest cube broadcast whole to every task (rows of four longs, ~32 MB).
MAX_BROADCAST_CELLS = 1_000_000


def assign_cells(
    trips: DataFrame,
    spec: CubeSpec = CubeSpec(),
    lat: str = "pickup_lat",
    lon: str = "pickup_lon",
    ts: str = "pickup_ts",
    keep: tuple[str, ...] = ("trip_id",),
) -> DataFrame:
    """Trips inside the study area with their cell indices.

    The area test compares bare coordinate columns with literals, so it is
    pushed into the Parquet scan; NULL and NaN coordinates never pass it.
    Trips whose day slot falls outside the cube (only possible with a start
    date) are dropped.
    """
    cells = trips.where(spec.in_area(lat, lon)).select(*keep, *cell_columns(lat, lon, ts, spec))
    return cells.where((F.col("day_idx") >= 0) & (F.col("day_idx") < spec.days))


def count_cells(cells: DataFrame, distinct: str | None = "trip_id") -> DataFrame:
    """Sparse cube: ``lat_idx, lon_idx, day_idx, n`` for occupied cells.

    With ``distinct`` each value counts once per cell (copies of a trip share
    their cell); Spark plans it as a partial aggregate on ``(cell, trip_id)``,
    so a crowded cell is spread over all tasks by ``trip_id`` before the small
    per-cell count.  With ``distinct=None`` every row counts.
    """
    agg = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return cells.groupBy(*CELL).agg(agg.cast("long").alias("n"))


def _bounded(df: DataFrame, spec: CubeSpec) -> DataFrame:
    """Broadcast hint for a per-cell table, which can never exceed the cube's size."""
    return F.broadcast(df) if spec.n_cells <= MAX_BROADCAST_CELLS else df


def cube_grid(spark: SparkSession, spec: CubeSpec = CubeSpec()) -> DataFrame:
    """Every cell of the cube once, generated from ``spark.range``."""
    per_lat = spec.n_lon * spec.days
    return spark.range(spec.n_cells).select(
        F.expr(f"id div {per_lat}").alias("lat_idx"),
        (F.expr(f"id div {spec.days}") % F.lit(spec.n_lon)).alias("lon_idx"),
        (F.col("id") % F.lit(spec.days)).alias("day_idx"),
    )


def densify(cube: DataFrame, spec: CubeSpec = CubeSpec()) -> DataFrame:
    """Every cell with its count, 0 when empty."""
    grid = cube_grid(cube.sparkSession, spec)
    joined = grid.join(_bounded(cube.select(*CELL, "n"), spec), CELL, "left")
    return joined.select(*CELL, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def cube_moments(cube: DataFrame, spec: CubeSpec = CubeSpec()) -> DataFrame:
    """One row: ``n_cells, total, sum_sq, mean, sd`` over all cells, empty ones as 0.

    Summing the sparse cube is enough, since empty cells add nothing to
    either sum; squares are 64-bit.
    """
    n = spec.n_cells
    sums = cube.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).cast("long").alias("sum_sq"),
    )
    mean = F.col("total") / F.lit(n)
    var = F.col("sum_sq") / F.lit(n) - F.col("mean") * F.col("mean")
    return (
        sums.select(F.lit(n).cast("long").alias("n_cells"), "total", "sum_sq", mean.alias("mean"))
        .select("n_cells", "total", "sum_sq", "mean", F.sqrt(F.greatest(F.lit(0.0), var)).alias("sd"))
    )


def neighbor_count(spec: CubeSpec = CubeSpec()) -> Column:
    """``W``: cells of the 3 x 3 x 3 block inside the cube (27, 18, 12 or 8)."""

    def span(c: str, n: int) -> Column:
        return F.least(F.col(c) + 1, F.lit(n - 1)) - F.greatest(F.col(c) - 1, F.lit(0)) + 1

    return (span("lat_idx", spec.n_lat) * span("lon_idx", spec.n_lon) * span("day_idx", spec.days)).cast("long")


OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def neighbor_sums(cube: DataFrame, spec: CubeSpec = CubeSpec()) -> DataFrame:
    """``L`` for every cell: the block sum of counts, the cell itself included.

    Each occupied cell sends its count to the 27 cells whose block holds it
    (a generate over a literal offset array), targets outside the cube are
    dropped, and the contributions are summed per target.  This is the band
    self-join without a nested loop; it reads the sparse cube only.
    """
    offsets = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in OFFSETS
    ])
    spread = cube.select(*CELL, "n", F.explode(offsets).alias("o")).select(
        (F.col("lat_idx") + F.col("o.a")).alias("lat_idx"),
        (F.col("lon_idx") + F.col("o.b")).alias("lon_idx"),
        (F.col("day_idx") + F.col("o.c")).alias("day_idx"),
        "n",
    )
    inside = (
        F.col("lat_idx").between(0, spec.n_lat - 1)
        & F.col("lon_idx").between(0, spec.n_lon - 1)
        & F.col("day_idx").between(0, spec.days - 1)
    )
    sums = spread.where(inside).groupBy(*CELL).agg(F.sum("n").cast("long").alias("l"))
    grid = cube_grid(cube.sparkSession, spec)
    return grid.join(_bounded(sums, spec), CELL, "left").select(
        *CELL, F.coalesce("l", F.lit(0)).cast("long").alias("l")
    )


def gi_star(l: Column, w: Column, n_cells: int, mean: float, sd: float) -> Column:
    """The Gi* z-score column from block sum ``l`` and block size ``w``; NULL on a zero denominator."""
    if n_cells <= 1 or sd == 0.0:
        return F.lit(None).cast("double")
    den = F.sqrt((F.lit(n_cells) * w - w * w) / F.lit(n_cells - 1)) * F.lit(sd)
    return F.when(den != 0, (l - F.lit(mean) * w) / den)


def getis_ord(cube: DataFrame, spec: CubeSpec = CubeSpec()) -> DataFrame:
    """Score every cell: ``lat_idx, lon_idx, day_idx, n, w, l, z``.

    The sparse cube is checkpointed first (it has at most ``spec.n_cells``
    rows), so the trips are scanned once although the moments, the block sums
    and the counts all read it; the two moments then enter the score as
    literals.
    """
    cube = checkpoint(cube.select(*CELL, "n"))
    m = cube_moments(cube, spec).first()
    dense = densify(cube, spec)
    sums = neighbor_sums(cube, spec)
    scored = dense.join(sums, CELL).withColumn("w", neighbor_count(spec))
    z = gi_star(F.col("l"), F.col("w"), spec.n_cells, float(m["mean"]), float(m["sd"]))
    return scored.select(*CELL, "n", "w", "l", z.alias("z"))


def top_cells(scored: DataFrame, k: int = 50, lowest: bool = False) -> DataFrame:
    """The ``k`` best-scoring cells (lowest with ``lowest``), NULL scores skipped.

    Ties are broken by cell index.  Spark plans order-plus-limit as a
    per-task top-k followed by one merge of at most ``k`` rows per task.
    """
    order = [F.asc("z") if lowest else F.desc("z"), *CELL]
    top = scored.where(F.col("z").isNotNull()).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_cells_per_day(scored: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best cells of every day slot; each day holds a bounded number of cells."""
    w = Window.partitionBy("day_idx").orderBy(F.desc("z"), "lat_idx", "lon_idx")
    return (
        scored.where(F.col("z").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )
