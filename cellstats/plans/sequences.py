"""Ordered neighbour lookups per key, split into time buckets.

A window partitioned only by subscriber puts a subscriber's whole history in one
task, which fails for a number that holds a large share of all records.  These
helpers give the same answers as ``lag``, ``lead`` and ``row_number`` over a
per-key order, but partition by ``(key, bucket)`` where the bucket is a period of
the ordering time (an hour by default):

1. the window runs inside each ``(key, bucket)``;
2. a summary with one row per ``(key, bucket)`` (its first and last rows and its row
   count) is small: a key has at most one row per bucket;
3. a window over that summary carries the previous bucket's last row, the next
   bucket's first row, or the count of earlier rows to the bucket's rows.

One key may still hold a large share of all rows within one hour: calls without a
number are one key.  ``busy_buckets`` finds such hours with a sketch of frequent items,
and gives them shorter buckets of their own.

``order`` is a list of plain ascending expressions that starts with the time column
the bucket is taken from, so bucket order agrees with row order; NULL placement is
encoded with an ``isNull()`` term before a nullable column.  A NULL key is one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstats.functions.columns import floor_time

DEFAULT_BUCKET_SECONDS = 3600
BUCKET_LENGTHS = (DEFAULT_BUCKET_SECONDS, 60, 1)  # each divides the one before
BUSY_ROWS = 100_000  # rows of one key and bucket beyond which the bucket is split
TRACKED_ITEMS = 10_000  # bounds the sketch, its result and what is sent to the driver
_B = "_seq_bucket"


def _period(key: str, time_col: str, seconds: int) -> Column:
    return F.xxhash64(F.col(key), floor_time(F.col(time_col), seconds))


def busy_buckets(df: DataFrame, key: str, time_cols: list[str], busy_rows: int = BUSY_ROWS) -> dict[str, Column]:
    """For each time column an expression of a row's bucket, as short as the key's rows there need.

    An hour in which a key has more than ``busy_rows`` rows is split into minutes, and such a
    minute into seconds; all others stay whole.  The sketch sees every row and keeps at most
    ``TRACKED_ITEMS`` periods of a length.  It may miss one that holds less than about 1/4000 of
    all rows, which is no large share of the work.  A missed period, or a hash shared by two,
    changes how rows are spread and never the result.  A second is not split further.

    The time columns of a row lie close together, as start and end do.  So one pass over the
    hours of the first is enough where no hour is busy; else a second pass looks at the rest.
    """
    def busy(asked: list[tuple[str, int]]) -> dict[tuple[str, int], list[int]]:
        hashes = df.select(*[_period(key, c, length).alias(f"p{i}") for i, (c, length) in enumerate(asked)])
        top = [F.expr(f"transform(filter(approx_top_k(p{i}, {TRACKED_ITEMS}, {TRACKED_ITEMS}), x -> x.count > {busy_rows}), x -> x.item)")
               for i in range(len(asked))]
        return dict(zip(asked, hashes.agg(*top).collect()[0]))

    first, *others = [(c, length) for c in time_cols for length in BUCKET_LENGTHS[:-1]]
    found = busy([first])
    if found[first]:
        found |= busy(others)
    buckets = {}
    for c in time_cols:
        bucket = floor_time(F.col(c), BUCKET_LENGTHS[-1])
        for length in reversed(BUCKET_LENGTHS[:-1]):
            periods = found.get((c, length))
            whole = floor_time(F.col(c), length)
            bucket = F.when(_period(key, c, length).isin(periods), bucket).otherwise(whole) if periods else whole
        buckets[c] = bucket
    return buckets


def busy_key(df: DataFrame, key: str, busy_rows: int = BUSY_ROWS) -> Column | None:
    """Whether a row's key has more than ``busy_rows`` rows, by the same kind of sketch; None if no key has."""
    top = F.expr(f"transform(filter(approx_top_k(h, {TRACKED_ITEMS}, {TRACKED_ITEMS}), x -> x.count > {busy_rows}), x -> x.item)")
    found = df.select(F.xxhash64(key).alias("h")).agg(top).first()[0]
    return F.xxhash64(key).isin(found) if found else None


def _join_summary(d: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    s = summary.withColumnRenamed(key, "_seq_key").withColumnRenamed(_B, "_seq_b")
    j = d.join(s, d[key].eqNullSafe(s["_seq_key"]) & (d[_B] == s["_seq_b"]), "left")
    return j.drop("_seq_key", "_seq_b")


def with_neighbours(df: DataFrame, key: str, order: list[Column], time_col: str,
                    prev: dict[str, str] | None = None, nxt: dict[str, str] | None = None,
                    first_flag: str | None = None, last_flag: str | None = None,
                    row_number: str | None = None,
                    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS, bucket: Column | None = None) -> DataFrame:
    """Add the previous row's values (``prev``: output -> source column) and the next
    row's values (``nxt``) in the per-key order; NULL where there is no such row.
    ``first_flag``/``last_flag`` name boolean columns marking the key's first/last row;
    ``row_number`` names a column numbering the key's rows in order from 1.  Without
    ``bucket_seconds`` a key's rows are ordered in one task: for keys known to be small.
    ``bucket`` replaces the fixed length by an expression from ``busy_buckets``."""
    prev, nxt = prev or {}, nxt or {}
    if bucket_seconds is None and bucket is None:
        w = Window.partitionBy(key).orderBy(*order)
        added = {out: F.lag(src).over(w) for out, src in prev.items()} | {out: F.lead(src).over(w) for out, src in nxt.items()}
        added |= {first_flag: F.lag(F.lit(1)).over(w).isNull()} if first_flag else {}
        added |= {last_flag: F.lead(F.lit(1)).over(w).isNull()} if last_flag else {}
        added |= {row_number: F.row_number().over(w)} if row_number else {}
        return df.select("*", *(c.alias(out) for out, c in added.items()))
    base = df.withColumn(_B, floor_time(F.col(time_col), bucket_seconds) if bucket is None else bucket)
    w = Window.partitionBy(key, _B).orderBy(*order)
    d = (base.withColumn("_seq_no_prev", F.lag(F.lit(1), 1).over(w).isNull())
         .withColumn("_seq_no_next", F.lead(F.lit(1), 1).over(w).isNull()))
    for out, src in prev.items():
        d = d.withColumn(out, F.lag(F.col(src), 1).over(w))
    for out, src in nxt.items():
        d = d.withColumn(out, F.lead(F.col(src), 1).over(w))
    order_key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    last_vals = F.struct(F.lit(1).alias("_x"), *[F.col(src).alias(out) for out, src in prev.items()])
    first_vals = F.struct(F.lit(1).alias("_x"), *[F.col(src).alias(out) for out, src in nxt.items()])
    if row_number:
        d = d.withColumn("_seq_rn", F.row_number().over(w))
    summary = base.groupBy(key, _B).agg(F.max_by(last_vals, order_key).alias("_seq_last"),
                                        F.min_by(first_vals, order_key).alias("_seq_first"),
                                        F.count(F.lit(1)).alias("_seq_n"))
    sw = Window.partitionBy(key).orderBy(_B)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, _B, F.lag("_seq_last", 1).over(sw).alias("_seq_prev"),
                             F.lead("_seq_first", 1).over(sw).alias("_seq_next"),
                             F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    d = _join_summary(d, summary, key)
    if row_number:
        d = d.withColumn(row_number, (F.col("_seq_rn") + F.col("_seq_off")).cast("int")).drop("_seq_rn")
    for out in prev:
        d = d.withColumn(out, F.when(F.col("_seq_no_prev"), F.col("_seq_prev")[out]).otherwise(F.col(out)))
    for out in nxt:
        d = d.withColumn(out, F.when(F.col("_seq_no_next"), F.col("_seq_next")[out]).otherwise(F.col(out)))
    if first_flag:
        d = d.withColumn(first_flag, F.col("_seq_no_prev") & F.col("_seq_prev").isNull())
    if last_flag:
        d = d.withColumn(last_flag, F.col("_seq_no_next") & F.col("_seq_next").isNull())
    return d.drop("_seq_no_prev", "_seq_no_next", "_seq_prev", "_seq_next", "_seq_off", _B)


def with_row_number(df: DataFrame, key: str, order: list[Column], time_col: str, out: str,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``row_number()`` over the per-key order: the number within the bucket plus the
    rows of the key's earlier buckets."""
    base = df.withColumn(_B, floor_time(F.col(time_col), bucket_seconds))
    d = base.withColumn("_seq_rn", F.row_number().over(Window.partitionBy(key, _B).orderBy(*order)))
    counts = base.groupBy(key, _B).agg(F.count(F.lit(1)).alias("_seq_n"))
    sw = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, _B, F.coalesce(F.sum("_seq_n").over(sw), F.lit(0)).alias("_seq_off"))
    d = _join_summary(d, offsets, key)
    return d.withColumn(out, (F.col("_seq_rn") + F.col("_seq_off")).cast("int")).drop("_seq_rn", "_seq_off", _B)
