"""Whole-degree grid points around places on the sphere."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from .nearby import EARTH_KM, haversine


def grid_points_near(places: DataFrame, radius_km: float) -> DataFrame:
    """Each row of ``places`` once per grid point within ``radius_km``, with ``grid_lat``, ``grid_lon`` and ``distance_km``.

    ``places`` has ``latitude`` and ``longitude`` as doubles. Grid longitudes run
    from -180 to 179. Only the points of the box around a place's circle are
    looked at, which goes all the way round where the circle holds a pole.
    """
    reach = min(radius_km / EARTH_KM, math.pi)
    rows = math.degrees(reach) + 1e-6  # a little more than needed, as the distance decides
    lat, lon = F.col("latitude"), F.col("longitude")
    half = F.when(F.abs(lat) + rows < 90, F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(min(reach, math.pi / 2))) / F.cos(F.radians(lat))))) + 1e-6)
    west, east = F.coalesce(F.ceil(lon - half), F.lit(-180)), F.coalesce(F.floor(lon + half), F.lit(179))
    south, north = F.greatest(F.ceil(lat - rows), F.lit(-90)), F.least(F.floor(lat + rows), F.lit(90))

    def whole(first, last):
        return F.explode(F.when(first <= last, F.sequence(first.cast("int"), last.cast("int"))))

    boxed = places.withColumn("grid_lat", whole(south, north)).withColumn("_lon", whole(west, east))
    placed = boxed.withColumn("grid_lon", (F.pmod(F.col("_lon") + 180, F.lit(360)) - 180).cast("int")).drop("_lon")
    apart = haversine(lat, lon, F.col("grid_lat"), F.col("grid_lon"))
    return (placed.withColumn("distance_km", 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), apart))))
            .where(F.col("distance_km") <= radius_km))
