"""Radius and nearest-neighbour search over (lon, lat) points.

Distances are haversine kilometres on a sphere. Single-origin searches filter
on a latitude band first (cheap, exact as a pre-filter) and then on the exact
distance. The radius self-join replaces a spatial index with an equi-join on
grid cells of the unit sphere's 3-D coordinates: two points within ``km`` of
each other are within the matching chord length in straight-line distance, so
their cells differ by at most one step on each axis. Working in 3-D makes the
180th meridian and the poles ordinary places.

The nearest neighbours of many points are searched in rounds with growing
cells. A point is settled once enough others are nearer than a cell is wide,
so those left for large cells are far apart, and few of them ever meet a
crowded cell.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, lat_margin_deg, unit_vector
from depotlens.session import new_work_dir
from depotlens.sources.tables import write_and_read


# Different places in one cell of the first round at most, and the factor by which cells grow from round to round.
MOST_IN_CELL = 100
GROWTH = 4
# Cells of the unit sphere don't get smaller than this, about 6 mm on earth.
LEAST_SIDE = 1e-9

_AROUND = list(itertools.product((-1, 0, 1), repeat=3))


def located(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Points whose longitude and latitude are both present."""
    return points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())


def with_distance(points: DataFrame, origin_lon: float, origin_lat: float,
                  out: str = "distance_km") -> DataFrame:
    return located(points).withColumn(out, haversine_km("lon", "lat", origin_lon, origin_lat))


def within_radius(points: DataFrame, origin_lon: float, origin_lat: float, km: float) -> DataFrame:
    """Points at most ``km`` from the origin, with their unrounded distance."""
    margin = lat_margin_deg(km) * (1 + 1e-9) + 1e-12
    band = (F.col("lat") >= origin_lat - margin) & (F.col("lat") <= origin_lat + margin)
    return (with_distance(located(points).where(band), origin_lon, origin_lat)
            .where(F.col("distance_km") <= F.lit(float(km))))


def nearest(points: DataFrame, origin_lon: float, origin_lat: float, k: int,
            id_col: str) -> DataFrame:
    """The ``k`` nearest points, ties to the lower id, numbered by ``rank``.

    ``orderBy().limit()`` is planned as a per-partition top-k and a merge,
    so only ``k`` rows per task move. NaN distances sort last.
    """
    top = (with_distance(points, origin_lon, origin_lat)
           .orderBy(F.col("distance_km").asc_nulls_last(), F.col(id_col).asc()).limit(k))
    w = Window.orderBy(F.col("distance_km").asc_nulls_last(), F.col(id_col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def _side(points: DataFrame, id_col: str, name: str) -> DataFrame:
    """The id and place of each measurable point, with columns that start with ``name``."""
    known = located(points).where(~F.isnan("lon") & ~F.isnan("lat"))
    x, y, z = unit_vector("lon", "lat")
    return known.select(F.col(id_col).alias(f"{name}_id"), F.col("lon").alias(f"{name}_lon"),
                        F.col("lat").alias(f"{name}_lat"), x.alias("_x"), y.alias("_y"), z.alias("_z"))


def _meet(left: DataFrame, left_id: str, right: DataFrame, right_id: str, km: float, how: str) -> DataFrame:
    """Join points of ``left`` (a_id) with those of ``right`` (b_id) at most ``km`` away.

    The left side is listed under its own grid cell and the 26 around it and
    joined with the right side's own cells, so each pair meets exactly once
    and the work follows the points in neighbouring cells, not all pairs.
    A task holds only its cells of the right side, whose points are listed once.
    """
    side = max(chord_for_km(km) * (1 + 1e-9), 1e-12)
    steps = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.lit(c).alias("z"))
                      for a, b, c in _AROUND])
    probe = _side(left, left_id, "a").withColumn("_o", F.explode(steps))
    build = _side(right, right_id, "b")
    for axis in "xyz":
        cell = F.floor(F.col(f"_{axis}") / side)
        probe = probe.withColumn(f"_{axis}", cell + F.col(f"_o.{axis}"))
        build = build.withColumn(f"_c{axis}", cell).drop(f"_{axis}")
    near = haversine_km("a_lon", "a_lat", "b_lon", "b_lat") <= F.lit(float(km))
    same = [F.col(f"_{axis}") == F.col(f"_c{axis}") for axis in "xyz"]
    return probe.drop("_o").join(build.hint("shuffle_hash"), [*same, near], how)


def near_pairs(left: DataFrame, left_id: str, right: DataFrame, right_id: str, km: float) -> DataFrame:
    """Each point of ``left`` with each point of ``right`` at most ``km`` away:
    (a_id, b_id, distance_km)."""
    return _meet(left, left_id, right, right_id, km, "inner").select(
        "a_id", "b_id", haversine_km("a_lon", "a_lat", "b_lon", "b_lat").alias("distance_km"))


def without_near(left: DataFrame, left_id: str, right: DataFrame, right_id: str, km: float) -> DataFrame:
    """Rows of ``left`` that have no point of ``right`` at most ``km`` away, or no id or place."""
    near = _meet(left, left_id, right, right_id, km, "left_semi").select(F.col("a_id").alias(left_id)).distinct()
    return left.join(near, left_id, "left_anti")


def pairs_within(points: DataFrame, km: float, id_col: str = "id") -> DataFrame:
    """All pairs (a < b) of located points at most ``km`` apart, with distance."""
    return near_pairs(points, id_col, points, id_col, km).where(F.col("a_id") < F.col("b_id"))


def _cell(side: float) -> list:
    return [F.floor(F.col(f"_{axis}") / side).alias(f"_c{axis}") for axis in "xyz"]


def _first_side(places: DataFrame, wanted: int) -> float:
    """A width at which the cells hold about ``wanted`` places, and none more than ``MOST_IN_CELL``."""
    side = min(2.0, math.sqrt(4 * math.pi * wanted / max(places.count(), 1)))
    while side > LEAST_SIDE and not (places.groupBy(*_cell(side)).count()
                                     .where(F.col("count") > MOST_IN_CELL).isEmpty()):
        side /= GROWTH
    return side


def nearest_others(points: DataFrame, id_col: str, k: int) -> DataFrame:
    """The ``k`` nearest other points of each located point: (id, rank, other_id, distance_km).

    Distances are rounded to 6 decimals, and equal ones go by the smaller id.
    Points have fewer than ``k`` neighbours only if there are no more. ``id_col``
    must be unique. Points at one place are searched for as one, which stands
    for its ``k + 1`` smallest ids; more can't be among the nearest of any point.
    """
    spark = points.sparkSession
    sides = write_and_read(spark, _side(points, id_col, "p"), new_work_dir(spark, "points"))
    by_id = Window.partitionBy("p_lon", "p_lat").orderBy("p_id")
    places = (sides.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1)
              .groupBy("p_lon", "p_lat").agg(*(F.first(f"_{axis}").alias(f"_{axis}") for axis in "xyz"),
                                             F.sort_array(F.collect_list("p_id")).alias("ids")))
    places = write_and_read(spark, places.withColumn("place", F.col("ids")[0]), new_work_dir(spark, "places"))
    open_, done, side = places, [], _first_side(places, k + 1)
    while True:
        # All places nearer than this lie in the cells around.
        reach = 2 * EARTH_RADIUS_KM * math.asin(side / 2) - 2e-6 if side < 2 else math.inf
        near = write_and_read(spark, _nearest_around(open_, places, side, k + 1, reach), new_work_dir(spark, "near"))
        done.append(near.where("settled"))
        if side >= 2 or near.where("not settled").isEmpty():
            break
        open_ = open_.join(near.where("not settled"), "place", "left_semi")
        side *= GROWTH
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    own = places.select("p_lon", "p_lat", "place").join(found, "place").drop("place")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("p_id")), 1, k)
    return (sides.select("p_id", "p_lon", "p_lat").join(own, ["p_lon", "p_lat"])
            .select("p_id", F.posexplode(others).alias("_at", "_n"))
            .select(F.col("p_id").alias("id"), (F.col("_at") + 1).alias("rank"), F.col("_n.id").alias("other_id"),
                    F.col("_n.km").alias("distance_km")))


def _nearest_around(seekers: DataFrame, places: DataFrame, side: float, n: int, reach: float) -> DataFrame:
    """The ``n`` nearest points around each seeker's cell, itself included, and whether none outside can be nearer."""
    steps = F.array(*[F.struct(*(F.lit(v).alias(a) for a, v in zip("xyz", step))) for step in _AROUND])
    probe = seekers.select("place", F.col("p_lon").alias("_lon"), F.col("p_lat").alias("_lat"), *_cell(side),
                           F.explode(steps).alias("_o"))
    probe = probe.withColumns({f"_c{axis}": F.col(f"_c{axis}") + F.col(f"_o.{axis}") for axis in "xyz"}).drop("_o")
    met = probe.join(places.select("p_lon", "p_lat", "ids", *_cell(side)), ["_cx", "_cy", "_cz"]).select(
        "place", "ids", F.round(haversine_km("_lon", "_lat", "p_lon", "p_lat"), 6).alias("km"))
    # The nearest n points lie at the nearest n places.
    first = Window.partitionBy("place").orderBy("km", F.col("ids")[0])
    met = met.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= n)
    every = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.col("km").alias("km"), i.alias("id")))))
    near = met.groupBy("place").agg(F.slice(F.sort_array(every), 1, n).alias("near"))
    settled = F.lit(True) if reach == math.inf else (F.size("near") == n) & (F.element_at("near", -1)["km"] < reach)
    return near.withColumn("settled", settled)
