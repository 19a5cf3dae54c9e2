"""Complaint clustering jobs: the full rebuild and incremental weekly rounds.

The rebuild writes three tables under its folder: sector matches, site scores and
complaint assignments (each replaced whole).  A round matches and scores the window's
complaints that earlier rounds left unassigned.  The assignment table has one partition
per round, named by the start of its window, and a round replaces its own partition, so
running a round again gives the same table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.functions.columns import ntz
from cellstats.operators import geo
from cellstats.plans.storage import read_latest, read_store, replace_slots, write_version
from cellstats.session import Stages

ASSIGNED_SCHEMA = T.StructType([
    T.StructField("sp_id", T.StringType()), T.StructField("site_id_agr", T.LongType()),
    T.StructField("site_id_cms", T.LongType()), T.StructField("inquiry_id", T.LongType()),
    T.StructField("latitude", T.StringType()), T.StructField("longitude", T.StringType()),
    T.StructField("registration_date", T.TimestampNTZType()), T.StructField("radius", T.DoubleType()),
    T.StructField("distance", T.DoubleType()), T.StructField("bearing", T.DoubleType()),
])


ROUND = "round_start"
SCORE_SCHEMA = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("e", T.DoubleType()),
                             T.StructField("inquiries", T.LongType())])


def _read_rounds(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, T.StructType(ASSIGNED_SCHEMA.fields + [T.StructField(ROUND, T.TimestampNTZType())]))


def read_assigned(spark: SparkSession, path: str) -> DataFrame:
    """The assignments of all rounds."""
    return _read_rounds(spark, path).select(ASSIGNED_SCHEMA.names)


def rebuild_clusters(complaints: DataFrame, cells: DataFrame, grid: DataFrame, as_of: _dt.datetime,
                     folder: str) -> DataFrame:
    """Full rebuild: sector matches, grid priority, site scores, best site per complaint."""
    spark = complaints.sparkSession
    matches_path, scores_path, assign_path = f"{folder}/sector_matches", f"{folder}/site_scores", f"{folder}/assignments"
    geo.match_sectors(complaints, cells, as_of).write.mode("overwrite").parquet(matches_path)
    matches = spark.read.parquet(matches_path)
    scores = geo.site_scores(matches, geo.site_priority(cells, grid))
    scores.write.mode("overwrite").parquet(scores_path)
    assigned = geo.assign_best_site(complaints, matches, spark.read.parquet(scores_path))
    assigned.write.mode("overwrite").parquet(assign_path)
    return spark.read.parquet(assign_path)


def cluster_round(complaints: DataFrame, cells: DataFrame, assigned_path: str, start: _dt.datetime,
                  end: _dt.datetime, symmetric_wrap: bool = False) -> DataFrame:
    """One incremental round over ``[start, end)``, replacing what this round assigned before.

    Complaints assigned by rounds with an earlier start are left out.  Returns the round's rows.
    """
    spark = complaints.sparkSession
    with Stages(spark, "cluster_round") as st:
        earlier = _read_rounds(spark, assigned_path).filter(F.col(ROUND) < ntz(start)).select(ASSIGNED_SCHEMA.names)
        matches = st.save(geo.match_sectors_window(complaints, cells, earlier, start, end, symmetric_wrap), "matches")
        scores = st.save(geo.site_scores_as_of(matches, earlier, end), "scores")
        rows = st.save(geo.assign_hotspots(complaints, matches, scores, earlier, start, end), "rows")
        replace_slots(rows.withColumn(ROUND, ntz(start)), assigned_path, [start], ROUND)
    return _read_rounds(spark, assigned_path).filter(F.col(ROUND) == ntz(start)).select(ASSIGNED_SCHEMA.names)


def cluster_rounds(complaints: DataFrame, cells: DataFrame, assigned_path: str, start: _dt.datetime,
                   end: _dt.datetime, step: _dt.timedelta) -> DataFrame:
    """Consecutive rounds over ``[start, end)`` in windows of ``step``; returns the assignment table."""
    t = start
    while t < end:
        cluster_round(complaints, cells, assigned_path, t, min(t + step, end))
        t += step
    return read_assigned(complaints.sparkSession, assigned_path)


def add_scores(new: DataFrame, path: str) -> DataFrame:
    """Add site scores to the stored score table and return it; each call adds once more."""
    spark = new.sparkSession
    write_version(geo.merge_scores(read_latest(spark, path, SCORE_SCHEMA), new), path)
    return read_latest(spark, path, SCORE_SCHEMA)
