"""Dense groups of points, of any shape and size.

A point with enough neighbours within the radius is a core point; core points
within the radius of each other belong together, and so on along chains; a point
near a core point joins its group. Points are put on tiles so small that all
points of one tile are neighbours. This settles most of the work by counting: a
tile with enough points has core points only, and all core points of a tile are
in one group. Only the few points of thin tiles are compared one by one, and the
groups are the connected components of tiles instead of points.

Whether two crowded tiles are linked is decided without comparing all their
points: both are halved along both axes again and again, and pairs of parts are
settled by the bounds of their points, until so few points are left that they
can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetile.functions.geometry import squared_distance
from spacetile.operators.components import connected_components
from spacetile.operators.join import salted_tile_join
from spacetile.sources.storage import checkpoint

#: Tiles to the radius. Points of one tile are closer than the radius (by 5 %, which covers rounding), and neighbours lie at most two tiles apart.
TILES_PER_RADIUS, REACH = 1.5, 2
#: Pairs of points that are compared directly for one pair of tiles or parts of tiles.
COMPARED = 10_000
_COLUMN = 1 << 32


def _tile(ix: Column, iy: Column) -> Column:
    return ix * F.lit(_COLUMN) + iy


def _part(side: float, level: int) -> list[Column]:
    """Column and row of the part of a tile that holds a point, after so many halvings."""
    return [F.floor(F.col(c) / F.lit(side) * F.lit(float(1 << level))).alias(f"i{c}") for c in "xy"]


def _reached(rows: DataFrame) -> DataFrame:
    """Each row on its own tile and on every tile that may hold a neighbour."""
    steps = F.expr(f"explode(flatten(transform(sequence(-{REACH}, {REACH}), a -> transform(sequence(-{REACH}, {REACH}), b -> a * {_COLUMN} + b))))")
    return rows.withColumn("step", steps).withColumn("tile_id", F.col("tile_id") + F.col("step")).drop("step")


def _bounds() -> list[Column]:
    return [F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax"), F.count(F.lit(1)).alias("n")]


def _between(a: str, b: str, pick) -> Column:
    """Squared least or greatest distance (by ``pick``) of points within two bounds."""
    ahead = lambda c: F.col(f"{b}.{c}min") - F.col(f"{a}.{c}max")
    back = lambda c: F.col(f"{a}.{c}min") - F.col(f"{b}.{c}max")
    if pick is F.min:
        gap = lambda c: F.greatest(ahead(c), back(c), F.lit(0.0))
    else:
        gap = lambda c: F.greatest(F.col(f"{b}.{c}max") - F.col(f"{a}.{c}min"), F.col(f"{a}.{c}max") - F.col(f"{b}.{c}min"))
    return gap("x") * gap("x") + gap("y") * gap("y")


def linked_tiles(core: DataFrame, side: float, radius: float, compared: int = COMPARED) -> DataFrame:
    """``a, b``: pairs of tiles of which some points (``x, y, tile_id``) lie within the radius."""
    near = F.lit(radius * radius)
    parts = checkpoint(core.groupBy("tile_id", *_part(side, 0)).agg(*_bounds()))
    ahead = _reached(parts.select("tile_id", F.col("tile_id").alias("a"))).where("tile_id > a")
    pairs = ahead.join(parts.select("tile_id"), "tile_id").select("a", F.col("tile_id").alias("b"))
    named = lambda name: parts.select(F.col("tile_id").alias(name), F.struct("ix", "iy", "xmin", "ymin", "xmax", "ymax", "n").alias(f"p{name}"))
    pairs = pairs.join(named("a"), "a").join(named("b"), "b")
    found, level = None, 0
    while True:
        measured = checkpoint(pairs.withColumn("least", _between("pa", "pb", F.min)).withColumn("most", _between("pa", "pb", F.max)).where(F.col("least") <= near))
        sure = measured.where(F.col("most") <= near).select("a", "b").distinct()
        open_ = measured.join(sure, ["a", "b"], "left_anti")
        few = open_.where(F.col("pa.n") * F.col("pb.n") <= compared)
        point = lambda name: core.select(F.col("tile_id").alias(name), *[c.alias(f"i{k}{name}") for c, k in zip(_part(side, level), "xy")], F.col("x").alias(f"x{name}"), F.col("y").alias(f"y{name}"))
        keys = few.select("a", "b", *[F.col(f"p{t}.i{c}").alias(f"i{c}{t}") for t in "ab" for c in "xy"])
        met = keys.join(point("a"), ["a", "ixa", "iya"]).join(point("b"), ["b", "ixb", "iyb"])
        close = met.where(squared_distance("xa", "ya", "xb", "yb") <= near).select("a", "b").distinct()
        settled = checkpoint(sure.union(close))
        found = settled if found is None else found.union(settled)
        many = open_.where(F.col("pa.n") * F.col("pb.n") > compared).join(settled, ["a", "b"], "left_anti")
        if many.isEmpty():
            return found
        level += 1
        wanted = many.select(F.explode(F.array("a", "b")).alias("tile_id")).distinct()
        parts = checkpoint(core.join(wanted, "tile_id", "left_semi").groupBy("tile_id", *_part(side, level)).agg(*_bounds()))
        outer = lambda c: F.shiftright(c, 1)
        named = lambda name: parts.select(F.col("tile_id").alias(name), outer("ix").alias(f"ox{name}"), outer("iy").alias(f"oy{name}"), F.struct("ix", "iy", "xmin", "ymin", "xmax", "ymax", "n").alias(f"p{name}"))
        many = many.select("a", "b", *[F.col(f"p{t}.i{c}").alias(f"o{c}{t}") for t in "ab" for c in "xy"])
        pairs = many.join(named("a"), ["a", "oxa", "oya"]).join(named("b"), ["b", "oxb", "oyb"]).select("a", "b", "pa", "pb")


def dense_clusters(points: DataFrame, radius: float, least: int, compared: int = COMPARED) -> DataFrame:
    """``point_id, cluster_id, is_core`` for each of ``points`` (``point_id, x, y``) that belongs to a dense group.

    A core point has ``least`` points within the radius, itself included; coincident points count each. ``cluster_id``
    is the lowest ``point_id`` among the group's core points. Other points near core points join the lowest group
    among theirs; the rest is left out. Coordinates may be up to a thousand million radii from 0.
    """
    side, near = radius / TILES_PER_RADIUS, F.lit(radius * radius)
    tiled = points.select("point_id", "x", "y", _tile(*_part(side, 0)).alias("tile_id"))
    thin = tiled.groupBy("tile_id").count().where(F.col("count") < least).select("tile_id")
    few = checkpoint(tiled.join(thin, "tile_id").select("point_id", "x", "y", "tile_id"))
    within = squared_distance("p.x", "p.y", "b.x", "b.y") <= near
    neighbours = salted_tile_join(tiled, _reached(few), within).groupBy("b.point_id").agg(F.count(F.lit(1)).alias("n"))
    judged = few.join(neighbours, "point_id")
    few_core = judged.where(F.col("n") >= least).select("point_id", "x", "y", "tile_id")
    core = checkpoint(tiled.join(thin, "tile_id", "left_anti").select("point_id", "x", "y", "tile_id").union(few_core))

    tiles = core.groupBy("tile_id").agg(F.min("point_id").alias("lowest"))
    components = connected_components(linked_tiles(core, side, radius, compared))
    grouped = tiles.join(components.withColumnRenamed("node", "tile_id"), "tile_id", "left").withColumn("component", F.coalesce("component", "tile_id"))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("cluster_id"))
    labels = checkpoint(grouped.join(lowest, "component").select("tile_id", "cluster_id"))

    beside = salted_tile_join(core, _reached(judged.where(F.col("n") < least).select("point_id", "x", "y", "tile_id")), within)
    beside = beside.select("b.point_id", "p.tile_id").distinct().join(labels, "tile_id").groupBy("point_id").agg(F.min("cluster_id").alias("cluster_id"))
    inside = core.join(labels, "tile_id").select("point_id", "cluster_id", F.lit(True).alias("is_core"))
    return inside.union(beside.select("point_id", "cluster_id", F.lit(False)))
