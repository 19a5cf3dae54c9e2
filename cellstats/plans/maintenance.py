"""Daily table maintenance: load, retention, then cold archive, for every table.

Each day the unexpired periods that are not in cold storage are written from the source,
whole, so late rows join them.  An archived period is closed: it is not loaded again.
Retention covers the hot and the cold table.

A failure on one table or period is logged in the outcome rows and the job goes on
with the rest, so one bad partition never blocks the others.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.plans.storage import (OUTCOME_SCHEMA, Policy, apply_retention, archive_cold, list_partitions, period_action,
                                     period_label, write_time_partitioned)

log = logging.getLogger(__name__)


def maintain_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]], folder: str, policy: Policy,
                    as_of: _dt.datetime) -> DataFrame:
    """For each ``name -> (rows, time column)``: write its open periods into ``folder/name/hot``,
    drop expired periods, move old ones to ``folder/name/cold``.  Returns the outcomes."""
    outcomes = []
    for name, (rows, ts) in tables.items():
        hot, cold = f"{folder}/{name}/hot", f"{folder}/{name}/cold"
        steps = []
        try:
            closed = period_label(F.col(ts), policy).isin(list(list_partitions(spark, cold, "period_label")))
            expired = period_action(F.col(ts), policy, as_of) == "drop"
            write_time_partitioned(rows.filter(F.col(ts).isNull() | ~(closed | expired)), hot, ts, policy)
            schema = T.StructType(rows.schema.fields + [T.StructField("period_label", T.StringType())])
            steps.append(apply_retention(spark, hot, policy, as_of))
            steps.append(apply_retention(spark, cold, policy, as_of))
            steps.append(archive_cold(spark, hot, cold, policy, as_of, schema))
        except Exception as exc:
            log.warning("maintenance of %s failed: %s", name, exc)
            steps.append(spark.createDataFrame([(None, None, "load", "FAILED", None, str(exc))], OUTCOME_SCHEMA))
        for s in steps:
            outcomes.append(s.withColumn("table_name", F.lit(name)))
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    return out.select("table_name", *OUTCOME_SCHEMA.names)
