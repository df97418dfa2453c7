"""How many rows lie near each place, by a grid in space.

Longitudes and latitudes become points on a sphere, cut into cubes: a cube's
task gets its own points and those within the radius of the cube, which are all
that its own can reach, at the poles and across the date line as well. Rows at
the same point are added up first.

Inside a cube the points lie in narrow strips, sorted along each. What is near
for certain is added up strip by strip without looking at single points, and
only points close to the edge of the circle are confirmed by their distance. So
the work for a place grows far more slowly than the number of places around it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The function for a cube runs on executors; ship it by value so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS = 6_371_000.0
"""Metres."""

# The width of a cube in radii. Narrower cubes copy more points to their neighbours.
CUBE_RADII = 4

# At most so many pairs of points are compared at once.
PAIRS_AT_ONCE = 2_000_000

_NUMBER = r"([+-]?[0-9]+(?:\.[0-9]*)?)"
_POINT = rf"^POINT \({_NUMBER} {_NUMBER}\)\z"


def coordinate(text: Column, place: int) -> Column:
    """Longitude (1) or latitude (2) of a ``POINT (lon lat)`` text; NULL for any other."""
    return F.nullif(F.regexp_extract(text, _POINT, place), F.lit("")).cast("double")


def _on_sphere(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Points in space, turned so that the first axis looks at the middle of them all."""
    lon, lat = np.radians(lon), np.radians(lat)
    points = EARTH_RADIUS * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    out = points.mean(axis=0)
    if np.linalg.norm(out) < 1:
        return points
    axes = np.linalg.qr(np.stack([out, *np.eye(3)[np.argsort(np.abs(out))[:2]]], axis=1))[0]
    return points @ axes


def _ranges(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every (row, place) with ``starts[row] <= place < ends[row]``, a bounded number at a time."""
    sizes = ends - starts
    total = np.cumsum(sizes)
    for first in range(0, int(total[-1]) if len(total) else 0, PAIRS_AT_ONCE):
        nth = np.arange(first, min(first + PAIRS_AT_ONCE, total[-1]))
        low, high = np.searchsorted(total, [nth[0], nth[-1]], side="right")
        kept = np.minimum(total[low : high + 1], nth[-1] + 1) - np.maximum(total[low : high + 1] - sizes[low : high + 1], nth[0])
        rows = np.repeat(np.arange(low, high + 1), kept)
        yield rows, starts[rows] + nth - (total[rows] - sizes[rows])


def weight_within(points: np.ndarray, weights: np.ndarray, asking: np.ndarray, radius: float) -> np.ndarray:
    """For each of the points ``asking``, the weight of all ``points`` at most ``radius`` metres away over the sphere.

    The second and third of the three coordinates should be those that spread most.
    """
    chord = 2 * EARTH_RADIUS * np.sin(min(radius / (2 * EARTH_RADIUS), np.pi / 2))
    if radius >= np.pi * EARTH_RADIUS:
        return np.full(len(asking), weights.sum())
    asked = np.argsort(asking[:, 2], kind="stable")
    own = asking[asked]
    found = np.zeros(len(own), dtype=np.int64)
    # Twice as many strips halve the pairs to compare, but double the sums to look up.
    strip = chord / np.clip(np.sqrt(len(points)) / 5, 1, 512)
    low = points[:, 2].min()
    strips = np.floor((points[:, 2] - low) / strip).astype(np.int64)
    order = np.lexsort((points[:, 1], strips))
    points, weights, strips = points[order], weights[order], strips[order]
    depth = np.ptp(np.concatenate([points[:, 0], own[:, 0]]))
    cuts = np.flatnonzero(np.diff(strips)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(points)], strict=True):
        across, heights = points[a:b, 1], points[a:b, 2]
        bottom, top = heights.min(), heights.max()
        first, last = np.searchsorted(own[:, 2], [bottom - chord, top + chord], side="left")
        if first == last:
            continue
        some = own[first:last]
        least = np.maximum(np.maximum(bottom - some[:, 2], some[:, 2] - top), 0)
        most = np.maximum(np.abs(some[:, 2] - bottom), np.abs(some[:, 2] - top))
        # A millimetre keeps rounding away from what is taken without a look.
        reach = np.sqrt(np.maximum(chord**2 - least**2, 0)) + 1e-3
        sure = np.sqrt(np.maximum(chord**2 - most**2 - depth**2, 0)) - 1e-3
        outer = np.searchsorted(across, some[:, 1] - reach), np.searchsorted(across, some[:, 1] + reach)
        inner = np.searchsorted(across, some[:, 1] - sure), np.searchsorted(across, some[:, 1] + sure)
        inner = inner[0], np.where(sure > 0, inner[1], inner[0])
        sums = np.concatenate([[0], np.cumsum(weights[a:b])])
        found[first:last] += sums[inner[1]] - sums[inner[0]]
        for starts, ends in ((outer[0], inner[0]), (inner[1], outer[1])):
            for rows, places in _ranges(starts, np.maximum(starts, ends)):
                near = ((points[a + places] - some[rows]) ** 2).sum(axis=1) <= chord**2
                found[first:last] += np.bincount(rows[near], weights[a + places[near]], len(some)).astype(np.int64)
    result = np.empty_like(found)
    result[asked] = found
    return result


def rows_within(df: DataFrame, location: str, radius: float, name: str) -> DataFrame:
    """One row per distinct ``location`` text, with the number of rows at most ``radius`` metres away as ``name``.

    Distances are great-circle distances in metres; rows at the place itself
    count. Texts that give no point on Earth are left out.
    """
    lon, lat = F.col("_lon"), F.col("_lat")
    places = df.groupBy(F.col(location).alias("_text")).agg(F.count(F.lit(1)).alias("_rows"))
    places = places.withColumns({"_lon": coordinate(F.col("_text"), 1), "_lat": coordinate(F.col("_text"), 2)})
    places = places.where((F.abs(lon) <= 180) & (F.abs(lat) <= 90))
    points = places.groupBy("_lon", "_lat").agg(F.sum("_rows").alias("_rows"))
    across = F.cos(F.radians(lat)) * EARTH_RADIUS
    axes = {"x": across * F.cos(F.radians(lon)), "y": across * F.sin(F.radians(lon)), "z": F.sin(F.radians(lat)) * EARTH_RADIUS}
    cube = lambda value: F.floor(value / (CUBE_RADII * radius)).cast("int")

    # A metre more than the radius, as cubes may count points twice but must miss none.
    reached = points.select("*", *[cube(value).alias(f"_own_{a}") for a, value in axes.items()], *[
        F.sequence(cube(value - radius - 1), cube(value + radius + 1)).alias(f"_all_{a}") for a, value in axes.items()
    ])
    for a in axes:
        reached = reached.withColumn(f"_{a}", F.explode(f"_all_{a}")).drop(f"_all_{a}")
    own = F.lit(True)
    for a in axes:
        own = own & (F.col(f"_{a}") == F.col(f"_own_{a}"))
    keys = [f"_{a}" for a in axes]

    def count(group: pa.Table) -> pa.Table:
        inside = group["_own"].to_numpy()
        if inside.any():
            on_sphere = _on_sphere(group["_lon"].to_numpy(), group["_lat"].to_numpy())
            near = weight_within(on_sphere, group["_rows"].to_numpy(), on_sphere[inside], radius)
        else:
            near = np.zeros(0, dtype=np.int64)
        asked = group.select(["_lon", "_lat"]).filter(pa.array(inside))
        return asked.append_column(name, pa.array(near, pa.int64()))

    # Counting takes long for few bytes, so the number of tasks must not follow from those.
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * df.sparkSession.sparkContext.defaultParallelism)
    counts = (
        reached.select(*keys, "_lon", "_lat", "_rows", own.alias("_own"))
        .repartition(tasks, *keys)
        .groupBy(*keys).applyInArrow(count, f"_lon double, _lat double, `{name}` bigint")
    )
    return places.drop("_rows").join(counts, ["_lon", "_lat"]).select(F.col("_text").alias(location), name)
