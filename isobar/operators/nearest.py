"""Nearest point on the globe among those that share a group, exactly and without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.geo import EARTH_RADIUS_KM, arc_km, globe_xyz

# Edges of the cubes that divide the globe, in km. Each divides the one before it by eight.
EDGES = (4096.0, 512.0, 64.0, 8.0)
AXES = ("x", "y", "z")


def _cube(edge: float) -> Column:
    """Number of the cube a point lies in: eleven bits for each axis."""
    x, y, z = (F.floor((F.col(a) + EARTH_RADIUS_KM) / edge) for a in AXES)
    return (x * 2048 + y) * 2048 + z


def _chord(point: Column) -> Column:
    return F.sqrt(sum(((F.col(a) - point[a]) * (F.col(a) - point[a]) for a in AXES), F.lit(0.0)))


def _to_cube(cube: Column, edge: float) -> Column:
    """Straight distance from a row's point to the closest place of a cube; 0 inside it."""
    gaps = []
    for axis, shift in zip(AXES, (22, 11, 0)):
        low = F.shiftright(cube, shift).bitwiseAND(F.lit(2047)) * edge - EARTH_RADIUS_KM
        gaps.append(F.greatest(low - F.col(axis), F.col(axis) - low - edge, F.lit(0.0)))
    return F.sqrt(sum((g * g for g in gaps), F.lit(0.0)))


def nearest_in_group(asked: DataFrame, points: DataFrame, group: str, name: str, value: str, tie_km: float = 1e-6) -> DataFrame:
    """The nearest of ``points`` with the same ``group`` for every row of ``asked``.

    Both have ``group``, ``lat`` and ``lon`` in degrees, valid and not NULL; ``points`` also has
    ``name`` and ``value``, and rows of ``asked`` are distinct. Adds ``source`` (the name),
    ``distance_km`` and ``value``, all NULL when the group has no point. Points less than
    ``tie_km`` farther than the nearest count as equally near; the first name wins.

    The search goes down a tree of cubes. Every cube shows one of its points, so the closest
    shown point bounds the answer, and cubes farther away than that are left out. A row
    carries the few cubes around its bound, however many points the group has.
    """
    keys, slack = asked.columns, 2 * tie_km
    located = [c.alias(a) for c, a in zip(globe_xyz(F.col("lat"), F.col("lon")), AXES)]
    spots = points.select(group, *located, F.struct(F.col(name).alias("source"), F.col(value).alias(value)).alias("found"))
    spots = spots.groupBy(group, *AXES).agg(F.min("found").alias("found")).withColumn("cube", _cube(EDGES[-1])).checkpoint()

    shown = [F.first(a).alias(a) for a in AXES]
    level, inside = spots.groupBy(group, "cube").agg(*shown), []
    for edge in EDGES[-2::-1]:
        within = level.withColumn("part", F.struct("cube", *AXES)).withColumn("cube", _cube(edge))
        level = within.groupBy(group, "cube").agg(F.collect_list("part").alias("parts"), *shown)
        inside.append(level.select(group, "cube", "parts"))
        level = level.drop("parts")
    top = level.groupBy(group).agg(F.collect_list(F.struct("cube", *AXES)).alias("parts"))

    def narrowed(rows: DataFrame, edge: float) -> DataFrame:
        """Replace the cubes' shown points with the bound they give and the cubes within it."""
        rows = rows.withColumn("bound", F.least("bound", F.array_min(F.transform("parts", _chord))))
        close = F.filter("parts", lambda p: _to_cube(p["cube"], edge) <= F.col("bound") + slack)
        return rows.select(*keys, *AXES, "bound", F.transform(close, lambda p: p["cube"]).alias("cubes"))

    rows = asked.select(*keys, *located, F.lit(None).cast("double").alias("bound")).join(top, group, "left")
    rows = narrowed(rows, EDGES[0])
    for edge, parts in zip(EDGES[1:], inside[::-1]):
        # A row meets each of its cubes apart, and only what is close in them is brought together.
        rows = rows.withColumn("cube", F.explode_outer("cubes")).drop("cubes").join(parts, [group, "cube"], "left")
        rows = narrowed(rows, edge).groupBy(*keys, *AXES).agg(F.min("bound").alias("bound"), F.flatten(F.collect_list("cubes")).alias("cubes"))
        rows = rows.withColumn("cubes", F.filter("cubes", lambda c: _to_cube(c, edge) <= F.col("bound") + slack))
    rows = rows.withColumn("cube", F.explode_outer("cubes")).drop("cubes")

    there = spots.select(group, "cube", F.struct(*AXES).alias("there"), "found")
    met = rows.join(there, [group, "cube"], "left")
    met = met.where(F.col("bound").isNull() | (_chord(F.col("there")) <= F.col("bound") + slack))
    met = met.withColumn("km", arc_km([F.col(a) for a in AXES], [F.col("there")[a] for a in AXES]))
    met = met.withColumn("least", F.min("km").over(Window.partitionBy(*keys)))
    near = met.where(F.col("least").isNull() | (F.col("km") < F.col("least") + tie_km))
    best = near.groupBy(*keys).agg(F.min(F.struct("found.source", "km", f"found.{value}")).alias("best"))
    return best.select(*keys, "best.source", F.col("best.km").alias("distance_km"), f"best.{value}")
