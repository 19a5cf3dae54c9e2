"""Shards of near-equal size by fixed virtual slots.

A row's id decides its slot, one of ``SLOTS``; a small versioned map says which shard each slot
is in.  Rebalancing writes the next version of the map and moves whole slots, so rows are never
hashed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstats.plans.storage import read_latest, write_version

SLOTS = 4096
MAP_SCHEMA = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("virtual_slot", T.LongType()), T.StructField("shard", T.IntegerType())])


def slotted_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, size (UTF-8 bytes of the text and one more), text_crc32 and the virtual slot of each row.

    A null text counts as empty; rows without an id share one slot.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(id_col), F.lit(SLOTS)).alias("virtual_slot"))


def first_map(spark: SparkSession, shards: int) -> DataFrame:
    """Version 1 of the map: slots dealt out in turn."""
    return spark.range(SLOTS).select(F.lit(1).alias("version"), F.col("id").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced_map(slot_map: DataFrame, rows: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map`` for ``shards`` shards, near equal in bytes.

    Slots are taken from the largest down.  Each stays in its shard while that has room up to the
    mean, and else goes to the shard with the fewest bytes so far.  Empty slots don't move.
    """
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    slots = slot_map.join(loads, "virtual_slot", "left").select("version", "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    ordered = slots.agg(F.max("version").alias("version"), F.sum("bytes").alias("total"), F.sort_array(F.collect_list(
        F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard"))).alias("slots"))  # one row: SLOTS entries
    empty = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.expr("cast(array() as array<int>)").alias("shards"))

    def place(state, slot):
        loads, own = state["loads"], slot["shard"]
        room = (F.element_at(loads, F.least(own + 1, F.lit(shards))) - slot["less"]) * shards <= F.col("total")
        stays = (own < shards) & (room | (slot["less"] == 0))
        shard = F.when(stays, own).otherwise((F.array_position(loads, F.array_min(loads)) - 1).cast("int"))
        return F.struct(F.transform(loads, lambda x, i: x - F.when(i == shard, slot["less"]).otherwise(F.lit(0))).alias("loads"),
                        F.concat(state["shards"], F.array(shard)).alias("shards"))

    placed = ordered.select("version", "slots", F.aggregate("slots", empty, place)["shards"].alias("shards"))
    return placed.select((F.col("version") + 1).alias("version"), F.explode(F.arrays_zip("slots", "shards")).alias("x")).select(
        "version", F.col("x.slots.virtual_slot").alias("virtual_slot"), F.col("x.shards").alias("shard"))


def next_map(rows: DataFrame, shards: int, folder: str) -> DataFrame:
    """Edit the newest map stored in ``folder`` for the present ``rows``, store it as the next version and return it.

    An empty folder first gets version 1.
    """
    spark = rows.sparkSession
    if read_latest(spark, folder, MAP_SCHEMA).isEmpty():
        write_version(first_map(spark, shards), folder)
    write_version(rebalanced_map(read_latest(spark, folder, MAP_SCHEMA), rows, shards), folder)
    return read_latest(spark, folder, MAP_SCHEMA)


def placed_rows(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``rows`` with shard and slot: the row's place in its shard, without gaps from 0.

    Rows are numbered within their virtual slot, and each virtual slot starts where the one
    before it in the shard ends, so no task sorts a whole shard.
    """
    counts = slot_map.join(rows.groupBy("virtual_slot").agg(F.count("*").alias("n")), "virtual_slot", "left")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(own)).join(F.broadcast(starts), "virtual_slot")  # SLOTS rows
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("start", "place"))
