"""Complaint clustering around the base stations whose sectors cover them.

Sector coverage is a theta join (distance and angle), which Spark would run as a
nested loop.  Instead each sector is exploded into the map tiles its coverage box
touches, each complaint gets the one tile it lies in, and the pairs are found with
an equi-join on the tile before the exact trigonometric test.  Tiles are smaller where
complaints are dense (``operators.tiles``).  The box is exact for
the spherical distance (latitude half-height ``r``, longitude half-width
``asin(sin r / cos lat)``, all longitudes near a pole), so no pair is lost.  The
exploded sector table grows with the number of cells, and with the complaints only
where a tile would hold too many of them.

Two algorithms share the geometry: a full rebuild (``match_sectors``,
``site_priority``, ``site_scores``, ``assign_best_site``) and an incremental round
over a time window (``match_sectors_window``, ``site_scores_as_of``,
``assign_hotspots``).
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cellstats.functions.columns import (EARTH_RADIUS_KM, bearing_to_complaint, days_between, ntz, parse_decimal,
                                         sphere_distance_km)
from cellstats.operators.tiles import TILE_POINTS, TileTree

DEFAULT_TILE_DEG = 0.05
GRID_TILE_DEG = 0.1
MIN_DISTANCE_KM = 0.001
WINDOW_RADIUS_CAP_KM = 4.0
HOTSPOT_QUANTILE = 0.9
ASSIGNMENT_COLUMNS = ["sp_id", "site_id_agr", "site_id_cms", "inquiry_id", "latitude", "longitude",
                      "registration_date"]
HOTSPOT_COLUMNS = ASSIGNMENT_COLUMNS + ["radius", "distance", "bearing"]


def complaint_points(complaints: DataFrame) -> DataFrame:
    """Complaints whose coordinate texts are decimal literals, with parsed ``lat``/``lon``."""
    return (complaints.withColumn("lat", parse_decimal(F.col("latitude")))
            .withColumn("lon", parse_decimal(F.col("longitude")))
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def usable_sectors(cells: DataFrame) -> DataFrame:
    """Cell listings with a beam and full geometry."""
    return cells.filter((F.col("width") > 0) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & F.col("azimuth").isNotNull() & F.col("avg_ms_bs_distance").isNotNull())


def with_coverage_box(sectors: DataFrame, radius: Column) -> DataFrame:
    """Add each sector's ``radius`` and its bounding box's half-height ``dlat`` and half-width ``dlon``
    in degrees; 180 where the coverage circle reaches a pole."""
    r = radius / F.lit(EARTH_RADIUS_KM)  # angular radius, radians
    ratio = F.try_divide(F.sin(r), F.cos(F.radians(F.col("latitude"))))
    full = F.coalesce(ratio >= F.lit(0.999), F.lit(True)) | (F.abs(F.col("latitude")) >= F.lit(89.999))
    half_width = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * F.lit(1.01) + F.lit(1e-9)
    return sectors.withColumns({"radius": radius, "dlat": F.degrees(r) * F.lit(1.01) + F.lit(1e-9),
                                "dlon": F.when(full, F.lit(180.0)).otherwise(half_width)})


def _pairs(points: DataFrame, sectors: DataFrame, radius: Column, tree: TileTree) -> DataFrame:
    s = sectors.select("site_id", "cell_id", "lac", "width", "azimuth", "latitude", "longitude", "avg_ms_bs_distance")
    s = tree.cover(with_coverage_box(s, radius)).withColumnsRenamed({"latitude": "s_lat", "longitude": "s_lon"})
    j = tree.place(points, "inquiry_id").join(s, tree.keys, "inner")
    return (j.withColumn("distance", sphere_distance_km(F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon")))
            .withColumn("bearing", bearing_to_complaint(F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon"))))


def match_sectors(complaints: DataFrame, cells: DataFrame, as_of: _dt.datetime,
                  tile: float = DEFAULT_TILE_DEG, tile_points: int = TILE_POINTS) -> DataFrame:
    """Complaint and sector pairs with ``distance < 2 * avg_ms_bs_distance`` and the
    bearing within half the beam width of the azimuth; ``age`` is the complaint's age
    in days at ``as_of``, rounded half away from zero."""
    pts = complaint_points(complaints).select("inquiry_id", "registration_date", "lat", "lon")
    radius = F.col("avg_ms_bs_distance") * F.lit(2.0)
    p = _pairs(pts, usable_sectors(cells), radius, TileTree.of(pts, tile, tile_points))
    m = p.filter((F.col("distance") < F.col("radius"))
                 & (F.abs(F.col("bearing") - F.col("azimuth")) < F.col("width") / F.lit(2.0)))
    age = F.round(days_between(F.col("registration_date"), ntz(as_of)), 0).cast("bigint")
    return m.select("inquiry_id", "site_id", "cell_id", "lac", "width", "azimuth", "radius", "distance",
                    age.alias("age"), "bearing")


def _unassigned(df: DataFrame, assigned: DataFrame | None) -> DataFrame:
    if assigned is None:
        return df
    ids = assigned.select("inquiry_id").filter(F.col("inquiry_id").isNotNull()).distinct()
    return df.join(ids, "inquiry_id", "left_anti")


def angle_offset(bearing: Column, azimuth: Column, symmetric_wrap: bool = False) -> Column:
    """Angular offset of the bearing from the azimuth.

    The default keeps the remainder's sign of the dividend, so 10 against 350 gives
    340; ``symmetric_wrap`` folds both ways (20)."""
    x = bearing - azimuth + F.lit(180.0)
    wrapped = F.pmod(x, F.lit(360.0)) if symmetric_wrap else x % F.lit(360.0)
    return F.abs(wrapped - F.lit(180.0))


def match_sectors_window(complaints: DataFrame, cells: DataFrame, assigned: DataFrame | None,
                         start: _dt.datetime, end: _dt.datetime, symmetric_wrap: bool = False,
                         tile: float = DEFAULT_TILE_DEG, tile_points: int = TILE_POINTS) -> DataFrame:
    """Unassigned complaints registered in ``[start, end)`` paired with sectors whose
    capped radius (``least(2 * avg, 4)`` km) reaches them and whose full beam width
    covers the bearing."""
    c = complaints.filter((F.col("registration_date") >= ntz(start)) & (F.col("registration_date") < ntz(end)))
    pts = complaint_points(c).select("inquiry_id", "registration_date", "lat", "lon")
    tree = TileTree.of(pts, tile, tile_points)
    radius = F.least(F.col("avg_ms_bs_distance") * F.lit(2.0), F.lit(WINDOW_RADIUS_CAP_KM))
    p = _pairs(_unassigned(pts, assigned), usable_sectors(cells), radius, tree)
    m = p.filter((F.col("distance") <= F.col("radius"))
                 & (angle_offset(F.col("bearing"), F.col("azimuth"), symmetric_wrap) <= F.col("width")))
    return m.select("inquiry_id", "site_id", "radius", "distance", "registration_date", "bearing")


def site_priority(cells: DataFrame, grid: DataFrame, tile: float = GRID_TILE_DEG) -> DataFrame:
    """Highest grid priority of the rectangles holding each short-id site (0 if none).

    Rectangles ``lat1 < lat <= lat2, lon1 < lon <= lon2`` are exploded into the tiles
    they span and matched to the site listings' tiles, then tested exactly.
    """
    sites = cells.filter(F.length(F.col("site_id").cast("string")) < 6)
    all_sites = sites.select("site_id").distinct()
    pts = (sites.select("site_id", "latitude", "longitude").filter(F.col("latitude").isNotNull()
                                                                    & F.col("longitude").isNotNull()).distinct()
           .withColumn("ti", F.floor(F.col("latitude") / tile).cast("bigint"))
           .withColumn("tj", F.floor(F.col("longitude") / tile).cast("bigint")))
    rects = (grid.select("lat1", "lat2", "lon1", "lon2", "color_priority")
             .withColumn("ti", F.explode(F.sequence(F.floor(F.col("lat1") / tile).cast("bigint"),
                                                    F.floor(F.col("lat2") / tile).cast("bigint"))))
             .withColumn("tj", F.explode(F.sequence(F.floor(F.col("lon1") / tile).cast("bigint"),
                                                    F.floor(F.col("lon2") / tile).cast("bigint")))))
    j = pts.join(rects, ["ti", "tj"], "inner").filter(
        (F.col("lat1") < F.col("latitude")) & (F.col("latitude") <= F.col("lat2"))
        & (F.col("lon1") < F.col("longitude")) & (F.col("longitude") <= F.col("lon2")))
    best = j.groupBy("site_id").agg(F.max("color_priority").alias("priority"))
    return (all_sites.join(best, "site_id", "left")
            .select("site_id", F.coalesce(F.col("priority"), F.lit(0)).cast("bigint").alias("priority")))


def _pre_e(age: Column) -> Column:
    return age * F.col("radius") / F.greatest(F.col("distance"), F.lit(MIN_DISTANCE_KM))


def site_scores(matches: DataFrame, priority: DataFrame) -> DataFrame:
    """Per matched site: ``e = priority * sum(age * radius / distance)`` over its sector
    matches and ``inquiries`` = match rows.  Sites without a priority score NULL; the
    priority multiplies the sum once, after aggregation."""
    per = matches.groupBy("site_id").agg(F.sum(_pre_e(F.col("age"))).alias("_s"),
                                         F.count(F.lit(1)).alias("inquiries"))
    j = per.join(priority, "site_id", "left")
    return j.select("site_id", (F.col("priority") * F.col("_s")).alias("e"), "inquiries")


def site_scores_as_of(matches: DataFrame, assigned: DataFrame | None, as_of: _dt.datetime) -> DataFrame:
    """Per site, from unassigned window matches registered before ``as_of``: one sector
    per (site, complaint), the greatest ``age / radius`` (ties: lowest radius, distance,
    bearing), ``age`` = rounded days + 1; ``e = sum(age * radius / distance)``."""
    m = _unassigned(matches.filter(F.col("registration_date") < ntz(as_of)), assigned)
    m = m.withColumn("age", F.round(days_between(F.col("registration_date"), ntz(as_of)), 0) + F.lit(1))
    w = Window.partitionBy("site_id", "inquiry_id").orderBy(
        F.try_divide(F.col("age"), F.col("radius")).desc_nulls_last(), F.col("radius").asc(), F.col("distance").asc(),
        F.col("bearing").asc())
    one = m.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return one.groupBy("site_id").agg(F.sum(_pre_e(F.col("age"))).alias("e"), F.count(F.lit(1)).alias("inquiries"))


def merge_scores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Additive upsert of site scores: sites on both sides add up (NULL stays NULL)."""
    o = old.select("site_id", F.col("e").alias("_eo"), F.col("inquiries").alias("_io"), F.lit(True).alias("_o"))
    n = new.select("site_id", F.col("e").alias("_en"), F.col("inquiries").alias("_in"), F.lit(True).alias("_n"))
    j = o.join(n, "site_id", "full")
    both = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    e = F.when(both, F.col("_eo") + F.col("_en")).when(F.col("_o").isNotNull(), F.col("_eo")).otherwise(F.col("_en"))
    i = (F.when(both, F.col("_io") + F.col("_in")).when(F.col("_o").isNotNull(), F.col("_io"))
         .otherwise(F.col("_in")))
    return j.select("site_id", e.alias("e"), i.alias("inquiries"))


def _sp_id(site: Column) -> Column:
    return F.concat(F.lit("SP_"), F.coalesce(site.cast("string"), F.lit("")))


def assign_best_site(complaints: DataFrame, matches: DataFrame, scores: DataFrame,
                     nulls_last: bool = False) -> DataFrame:
    """Every complaint with its top-scoring matched site.

    The greatest ``e`` wins, a NULL score counting as greatest unless ``nulls_last``;
    ties go to the lowest site id.  Complaints without a match keep a NULL site.
    """
    cand = matches.select("inquiry_id", "site_id").distinct().join(scores.select("site_id", "e"),
                                                                    "site_id", "left")
    null_first = F.col("e").isNotNull() if not nulls_last else F.col("e").isNull()
    key = F.struct(null_first.alias("k0"), (-F.col("e")).alias("k1"), F.col("site_id").alias("k2"))
    best = cand.groupBy("inquiry_id").agg(F.min_by("site_id", key).alias("site_id_agr"))
    j = complaints.join(best, "inquiry_id", "left")
    return j.select(_sp_id(F.col("site_id_agr")).alias("sp_id"), "site_id_agr", F.col("site_id").alias("site_id_cms"),
                    "inquiry_id", "latitude", "longitude", "registration_date")


def best_scores(matches: DataFrame, scores: DataFrame) -> DataFrame:
    """Per matched complaint: its best site (greatest ``e``, ties lowest site id) and that
    score rounded to 6 decimals."""
    cand = matches.select("inquiry_id", "site_id").distinct().join(scores.select("site_id", "e"),
                                                                    "site_id", "left")
    key = F.struct(F.col("e").isNull().alias("k0"), (-F.col("e")).alias("k1"), F.col("site_id").alias("k2"))
    best = cand.groupBy("inquiry_id").agg(F.min_by(F.struct("site_id", "e"), key).alias("b"))
    return best.select("inquiry_id", F.col("b.site_id").alias("site_id"), F.round(F.col("b.e"), 6).alias("best_e"))


def exact_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10000):
    """Continuous (interpolated) quantile of a column, exactly, without gathering the column.

    Approximate quantiles give three values around the wanted rank and counts tell where
    the rank lies among them.  If it is none of the three, the search goes on between its
    neighbours, with about ``4 / accuracy`` of the values left, so a few passes suffice at
    any size.  Only those values and counts reach the caller.  Returns None for no values.
    """
    v = F.col("v")
    vals = df.select(F.col(col).cast("double").alias("v")).filter(v.isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = vals.count()
        if n == 0:
            return None
        pos = q * (n - 1)
        rank = int(math.floor(pos))
        rest, below, size = vals, 0, n
        while True:
            p = (rank - below + 0.5) / size
            around = [max(0.0, p - 2.0 / accuracy), p, min(1.0, p + 2.0 / accuracy)]
            cuts = rest.agg(F.percentile_approx("v", around, accuracy)).collect()[0][0]
            counts = rest.agg(*[F.count_if(c) for x in cuts for c in (v < F.lit(x), v <= F.lit(x))]).collect()[0]
            places = [(x, below + counts[2 * i], below + counts[2 * i + 1]) for i, x in enumerate(cuts)]
            hit = [(x, upto) for x, under, upto in places if under <= rank < upto]
            if hit:
                break
            lower = [(x, upto) for x, _, upto in places if upto <= rank]
            upper = [(x, under) for x, under, _ in places if under > rank]
            end = below + size
            if lower:
                rest, below = rest.filter(v > F.lit(lower[-1][0])), lower[-1][1]
            if upper:
                rest, end = rest.filter(v < F.lit(upper[0][0])), upper[0][1]
            size = end - below
        value, upto = hit[0]
        if pos == rank or rank + 1 < upto:
            return value
        following = vals.filter(v > F.lit(value)).agg(F.min("v")).collect()[0][0]
        return value + (pos - rank) * (following - value)
    finally:
        vals.unpersist()


def carried_matches(assigned: DataFrame | None) -> DataFrame | None:
    """Rows already assigned, in the shape of window matches, for the threshold."""
    if assigned is None:
        return None
    return assigned.select("inquiry_id", F.col("site_id_agr").alias("site_id"), "radius", "distance",
                           "registration_date", "bearing")


def hotspot_threshold(matches: DataFrame, scores: DataFrame, assigned: DataFrame | None = None,
                      q: float = HOTSPOT_QUANTILE):
    """The exact interpolated ``q`` quantile of best scores over all matched complaints,
    assigned ones carried in."""
    carried = carried_matches(assigned)
    allm = matches.select("inquiry_id", "site_id")
    if carried is not None:
        allm = allm.unionByName(carried.select("inquiry_id", "site_id"))
    return exact_quantile(best_scores(allm, scores), "best_e", q)


def assign_hotspots(complaints: DataFrame, matches: DataFrame, scores: DataFrame, assigned: DataFrame | None,
                    start: _dt.datetime, end: _dt.datetime, q: float = HOTSPOT_QUANTILE,
                    threshold: float | None = None) -> DataFrame:
    """Assign unassigned window complaints whose best score is strictly above the
    ``q`` quantile of best scores, with the nearest matching sector of that site."""
    if threshold is None:
        threshold = hotspot_threshold(matches, scores, assigned, q)
    best = best_scores(matches, scores)
    best = best.filter(F.col("best_e") > F.lit(threshold)) if threshold is not None else best.filter(F.lit(False))
    sector = matches.join(best.select("inquiry_id", "site_id"), ["inquiry_id", "site_id"], "left_semi")
    key = F.struct(F.col("distance").alias("k0"), F.col("radius").alias("k1"), F.col("bearing").alias("k2"))
    nearest = (sector.groupBy("inquiry_id", F.col("site_id").alias("_best_site"))
               .agg(F.min_by(F.struct("radius", "distance", "bearing"), key).alias("n")))
    c = complaints.filter((F.col("registration_date") >= ntz(start)) & (F.col("registration_date") < ntz(end)))
    c = _unassigned(c, assigned)
    j = c.join(nearest, "inquiry_id", "inner")
    return j.select(_sp_id(F.col("_best_site")).alias("sp_id"), F.col("_best_site").alias("site_id_agr"),
                    F.col("site_id").alias("site_id_cms"), "inquiry_id", "latitude", "longitude",
                    "registration_date", F.col("n.radius").alias("radius"), F.col("n.distance").alias("distance"),
                    F.col("n.bearing").alias("bearing"))


def approx_threshold(matches: DataFrame, scores: DataFrame, q: float = HOTSPOT_QUANTILE,
                     accuracy: int = 10000, exact_below: int = 100) -> DataFrame:
    """One row: an approximate ``q`` quantile of best scores (rank error about
    ``1 / accuracy``) and the exact number of matched complaints; small inputs get the
    exact interpolated value."""
    best = best_scores(matches, scores)
    stats = best.agg(F.count(F.lit(1)).alias("matched"),
                     F.percentile_approx("best_e", q, accuracy).alias("approx")).collect()[0]
    value = stats["approx"]
    if stats["matched"] < exact_below:
        value = exact_quantile(best, "best_e", q)
    spark = matches.sparkSession
    return spark.createDataFrame([(None if value is None else float(value), int(stats["matched"]))],
                                 "threshold double, matched bigint")


def top_sites(scores: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sites with the highest score (ties: lowest site id), ranked 1..k.

    Spark takes the top ``k`` of each partition and merges them, so no global sort runs;
    the ranks come from one sorted array of at most ``k`` rows.
    """
    top = scores.filter(F.col("e").isNotNull()).orderBy(F.col("e").desc(), F.col("site_id").asc()).limit(k)
    ranked = top.agg(F.array_sort(F.collect_list(F.struct((-F.col("e")).alias("k0"), F.col("site_id").alias("k1"),
                                                          "site_id", "e", "inquiries"))).alias("a"))
    out = ranked.select(F.posexplode("a").alias("pos", "r"))
    return out.select((F.col("pos") + 1).cast("int").alias("rank"), "r.site_id", "r.e", "r.inquiries")
