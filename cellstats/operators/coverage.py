"""Complaints outside every sector, with the nearest base station.

The nearest station may be at any distance, so there is no radius to join on.  Points
are placed in cubes through which the globe's surface passes, with edges of 1, 4, 16 km
and so on.  The smallest edge at which a complaint's cube or a neighbour of it holds a
station bounds the distance to the nearest one, which then lies in the neighbourhood one
size up.  Only the stations there are compared, by exact distance.  Cubes have no seams at
the poles or the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstats.functions.columns import DEG_TO_RAD, EARTH_RADIUS_KM, sphere_distance_km
from cellstats.operators.geo import complaint_points

# Edges are 4**size km; at the last two sizes a neighbourhood holds the whole globe.
SIZES = range(9)
AXES = ["x", "y", "z"]


def _cube(lat: str, lon: str) -> list[Column]:
    a, b = F.col(lat) * DEG_TO_RAD, F.col(lon) * DEG_TO_RAD
    edge = F.pow(F.lit(4.0), F.col("size"))
    place = {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}
    return [F.floor(place[k] * EARTH_RADIUS_KM / edge).alias(k) for k in AXES]


def _with_neighbours(df: DataFrame) -> DataFrame:
    for k in AXES:
        df = df.withColumn(k, F.explode(F.array(*[F.col(k) + d for d in (-1, 0, 1)])))
    return df


def coverage_gaps(complaints: DataFrame, matches: DataFrame, cells: DataFrame) -> DataFrame:
    """Complaints with usable coordinates and no row in ``matches``: nearest site and its distance in km.

    Every listing with a position is a candidate; equal distances go to the lowest site id.
    Without any such listing the site is NULL.
    """
    gaps = (complaint_points(complaints).select("inquiry_id", "registration_date", "lat", "lon")
            .join(matches.select("inquiry_id"), "inquiry_id", "left_anti"))
    sizes = F.explode(F.array(*[F.lit(s) for s in SIZES])).alias("size")
    stations = cells.select("site_id", "latitude", "longitude").dropna().distinct()
    placed = stations.select("*", sizes).select("site_id", "latitude", "longitude", "size", *_cube("latitude", "longitude"))
    near = _with_neighbours(placed.select("size", *AXES).distinct()).distinct()
    places = gaps.select("lat", "lon").distinct()
    reach = (places.select("*", sizes).select("lat", "lon", "size", *_cube("lat", "lon")).join(near, ["size", *AXES])
             .groupBy("lat", "lon").agg(F.least(F.min("size") + 1, F.lit(SIZES[-1])).alias("size")))
    around = _with_neighbours(reach.select("lat", "lon", "size", *_cube("lat", "lon")))
    distance = sphere_distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    nearest = (around.join(placed, ["size", *AXES]).select("lat", "lon", "site_id", distance.alias("distance"))
               .groupBy("lat", "lon").agg(F.min(F.struct("distance", "site_id")).alias("n")))
    return gaps.join(nearest, ["lat", "lon"], "left").select("inquiry_id", "registration_date", "n.site_id", "n.distance")
