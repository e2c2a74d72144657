"""Great-circle distances and nearest-site assignment.

The nearest site is found on a grid: sites are copied into the cells around their own, and
each point meets the sites of its cell.  Points whose answer could lie outside the searched
cells are searched again on a grid of twice the cell size.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyzone.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km, from decimal degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def nearest_site(
    points: DataFrame, sites: DataFrame, point_id: str, site_id: str, columns: int = 256
) -> DataFrame:
    """``point_id, site_id, distance_km``: each point's nearest site (smaller id on ties).

    ``points`` and ``sites`` carry ``Latitud`` and ``Longitud`` in decimal degrees.  The first
    grid has ``columns`` cells around the globe, a power of two; each later one has half as
    many, so a site is copied nine times at most in every round.  A site outside the nine
    cells around a point is at least one cell away: along a meridian, or sideways, where
    that is at least ``2 / pi * cos(latitude)`` as far.  A best site within that distance
    is final.  On the last grid every site is a candidate.  Points without coordinates, and
    all points if there are no sites, get NULL; repeated points stay separate.
    """
    ensure_checkpoint_dir(points.sparkSession)
    located = sites.select(
        F.col(site_id).alias("_site"), F.col("Latitud").alias("_lat"), F.col("Longitud").alias("_lon")
    )
    point = ["_row", point_id, "Latitud", "Longitud"]
    remaining = points.withColumn("_row", F.monotonically_increasing_id()).select(*point).checkpoint()
    steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in product((-1, 0, 1), repeat=2)])
    found = None
    while True:
        size, last = 360 / columns, columns <= 2

        def cell(degrees: str) -> Column:
            return F.floor(F.col(degrees) / F.lit(size))

        copies = located.withColumn("_step", F.explode(steps)).select(
            *located.columns,
            (cell("_lat") + F.col("_step.y")).alias("_cy"),
            F.pmod(cell("_lon") + F.col("_step.x"), F.lit(columns)).alias("_cx"),
        )
        placed = remaining.withColumns(
            {"_cy": cell("Latitud"), "_cx": F.pmod(cell("Longitud"), F.lit(columns))}
        )
        distance = haversine_km(F.col("Latitud"), F.col("Longitud"), F.col("_lat"), F.col("_lon"))
        candidate = F.when(F.col("_site").isNotNull(), F.struct(distance.alias("km"), F.col("_site").alias("id")))
        best = (
            placed.join(copies, ["_cy", "_cx"], "left").groupBy(*point).agg(F.min(candidate).alias("_best")).checkpoint()
        )
        reach = math.radians(size) * EARTH_RADIUS_KM
        highest = F.least(F.lit(90.0), F.abs("Latitud") + F.lit(size))
        certain = F.col("_best.km") <= F.lit(reach * 2 / math.pi) * F.cos(F.radians(highest))
        settled = F.lit(last) | F.coalesce(certain, F.lit(False))
        final = best.where(settled).select(
            point_id, F.col("_best.id").alias(site_id), F.col("_best.km").alias("distance_km")
        )
        found = final if found is None else found.unionByName(final)
        remaining = best.where(~settled).select(*point)
        if last or remaining.isEmpty():
            return found
        columns //= 2
