"""Sector matching where complaints are dense, against every pair; the rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellstats.functions.columns import bearing_to_complaint, sphere_distance_km
from cellstats.operators import geo

DAY = dt.datetime(2026, 5, 3)
CELLS = "site_id long, lac long, cell_id long, latitude double, longitude double, azimuth double, width double, avg_ms_bs_distance double"
COMPLAINTS = "inquiry_id long, latitude string, longitude string, registration_date timestamp_ntz"


def a_town(spark, lat, lon, n=1200):
    """A third of the complaints at one address, a third around it and a third over the country."""
    r = random.Random(f"{lat} {lon}")
    complaints = []
    for k in range(n):
        spread = (0, 0.01, 0.3)[k % 3]
        east = (lon + r.gauss(0, spread) + 180) % 360 - 180
        complaints.append((k, f"{max(-90, min(90, lat + r.gauss(0, spread))):.6f}", f"{east:.6f}", DAY))
    cells = [(k, 1, k, lat + r.gauss(0, 0.05), (lon + r.gauss(0, 0.05) + 180) % 360 - 180, r.uniform(0, 360), r.choice([60.0, 360.0]),
              r.choice([0.3, 1.0, 2.0, 12.0])) for k in range(60)]
    return spark.createDataFrame(complaints, COMPLAINTS), spark.createDataFrame(cells, CELLS)


@pytest.mark.parametrize("lat,lon", [(55.1, 37.2), (-33.4, 179.99), (0.0, -0.001), (89.7, 10.0)])
def test_split_tiles_lose_and_repeat_no_pair(spark, lat, lon):
    complaints, cells = a_town(spark, lat, lon)
    every = geo.complaint_points(complaints).select("inquiry_id", "lat", "lon").crossJoin(cells)
    place = [F.col(c) for c in ("latitude", "longitude", "lat", "lon")]
    every = every.filter((sphere_distance_km(*place) < F.col("avg_ms_bs_distance") * 2)
                         & (F.abs(bearing_to_complaint(*place) - F.col("azimuth")) < F.col("width") / 2))
    want = sorted(map(tuple, every.select("inquiry_id", "cell_id").collect()))
    for most in (50, 10 ** 6):
        got = geo.match_sectors(complaints, cells, DAY, tile_points=most).select("inquiry_id", "cell_id").collect()
        assert sorted(map(tuple, got)) == want
    assert len(want) > 500


def test_window_matches_are_the_same_in_split_tiles(spark):
    complaints, cells = a_town(spark, 55.1, 37.2, 600)
    assigned = complaints.filter("inquiry_id % 5 = 0").select("inquiry_id")
    results = [sorted(map(tuple, geo.match_sectors_window(complaints, cells, assigned, DAY, DAY + dt.timedelta(days=1), tile_points=most).collect()))
               for most in (40, 10 ** 6)]
    assert results[0] == results[1] and len(results[0]) > 100


def test_no_complaints(spark):
    complaints, cells = a_town(spark, 55.1, 37.2, 3)
    assert geo.match_sectors(complaints.limit(0), cells, DAY).count() == 0
