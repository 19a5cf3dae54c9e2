"""Packing documents into sequences of fixed length by a grouping genetic algorithm.

Documents that need a bin with others are dealt to islands.  An island evolves a few packings:
a child takes whole well-filled bins from one parent, keeps the other parent's bins that hold
none of the same documents, and fits the displaced ones where the least room is left.  After an
epoch each island's full bins are final, and the rest of its best packing (the elite) migrates:
its bins meet those of other islands and start the next epoch's population there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.llm import token_ids
from cellstats.llm.token_store import with_end
from cellstats.session import Stages

ISLAND_PIECES = 8_000  # pieces on an island, about
POPULATION = 4
GENERATIONS = 6
EPOCHS = 3


def pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of ``size`` with the shorter one first: id, piece, start, length, ids_crc32."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.encoder(tokenizer)
        for batch in batches:
            for row, ids, offsets in encoder.encode(batch.column(1)):
                ids, bounds = with_end(ids, offsets, end_id)
                raw, out = ids.astype("<u4"), []
                for doc, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    cuts = [a, *range(b - (b - a - 1) // size * size, b + 1, size)]
                    out += [(row + doc, k, x - a, y - x, zlib.crc32(raw[x:y])) for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:]))]
                at, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *(pa.array(c, pa.int64()) for c in columns)],
                                                 ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        cut, f"id {docs.schema[id_col].dataType.simpleString()}, piece long, start long, length long, ids_crc32 long")


def best_fit(bins: list[list[int]], items: list[int], lengths: list[int], size: int) -> list[list[int]]:
    """Put ``items``, longest first, each into the bin with the least room that still takes it; changes ``bins``."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_ = 0  # bit r: some bin has room r
    for b, own in enumerate(bins):
        room = size - sum(lengths[i] for i in own)
        by_room[room].append(b)
        open_ |= 1 << room
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        fitting = open_ >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_ &= ~(1 << room)
            bins[b].append(i)
        else:
            room, b = size, len(bins)
            bins.append([i])
        by_room[room - lengths[i]].append(b)
        open_ |= 1 << (room - lengths[i])
    return bins


def evolve(start: list[list[int]], lengths: list[int], size: int, rng: np.random.Generator) -> list[list[int]]:
    """The best packing found; ``start`` is one of the first population, a best fit of all pieces another."""
    def fitness(bins: list[list[int]]) -> tuple[int, int]:
        return -len(bins), sum(sum(lengths[i] for i in own) ** 2 for own in bins)

    def child(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
        injected = [own for own in b if sum(lengths[i] for i in own) >= size - 1 and rng.random() < 0.7]
        held = {i for own in injected for i in own}
        kept = []
        for own in a:  # bins with room are emptied, and a few full ones as mutation
            if held.isdisjoint(own) and sum(lengths[i] for i in own) >= size - 2 and rng.random() > 0.05:
                kept.append(own)
        held.update(i for own in kept for i in own)
        return best_fit([list(own) for own in injected + kept], [i for i in range(len(lengths)) if i not in held], lengths, size)

    population = [start, best_fit([], list(range(len(lengths))), lengths, size)]
    while len(population) < POPULATION:
        population.append(child(population[-1], population[0]))
    population.sort(key=fitness, reverse=True)
    for _ in range(GENERATIONS):
        if -(-sum(lengths) // size) == len(population[0]):
            break  # no packing has fewer bins
        a, b = sorted(rng.choice(len(population), 2, replace=False))
        population.append(child(population[a], population[b]))
        population = sorted(population, key=fitness, reverse=True)[:POPULATION]
    return population[0]


def _island(size: int, epoch: int):
    """Packs the rows of one island; bins that are full, or all in the last epoch, are final."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("bin", "id", "piece", "ids_crc32")])
        lengths, island = table["length"].to_pylist(), table["island"][0].as_py()
        start: dict[int, list[int]] = {}
        for i, b in enumerate(table["bin"].to_pylist()):
            start.setdefault(b, []).append(i)
        bins = evolve(list(start.values()), lengths, size, np.random.default_rng([epoch, island]))
        order = [i for own in bins for i in own]
        total = [sum(lengths[i] for i in own) for own in bins]
        before = [x for own in bins for x in np.cumsum([0, *(lengths[i] for i in own[:-1])]).tolist()]
        repeat = [len(own) for own in bins]
        out = table.select(["id", "piece", "start", "length", "ids_crc32"]).take(pa.array(order, pa.int64()))
        numbers = (epoch << 58) + (island << 24) + np.arange(len(bins))
        return (out.append_column("bin", pa.array(np.repeat(numbers, repeat)))
                .append_column("offset", pa.array(before, pa.int64()))
                .append_column("final", pa.array(np.repeat([epoch == EPOCHS - 1 or t == size for t in total], repeat))))

    return pack


def packed(rows: DataFrame, size: int, stages: Stages) -> DataFrame:
    """``rows`` of ``pieces`` with sequence_id and offset."""
    rows = stages.save(rows, "pieces", keep=True)
    short = rows.where(F.col("length") < size)
    islands = max(1, round(short.count() / ISLAND_PIECES))
    state = short.select("id", "piece", "start", "length", "ids_crc32", F.monotonically_increasing_id().alias("bin"))
    settled = []
    for epoch in range(EPOCHS):
        kind = rows.schema["id"].dataType.simpleString()
        state = state.withColumn("island", F.pmod(F.xxhash64("bin"), F.lit(islands))).groupBy("island").applyInArrow(
            _island(size, epoch), f"id {kind}, piece long, start long, length long, ids_crc32 long, bin long, offset long, final boolean")
        state = stages.save(state, f"epoch_{epoch}", keep=True)
        settled.append(state.where("final").drop("final"))
        state = state.where("not final").drop("final", "offset")
        islands = max(1, round(state.count() / ISLAND_PIECES))
    # Full pieces are sequences of their own, numbered below 0.
    out = rows.where(F.col("length") == size).select("*", (-1 - F.monotonically_increasing_id()).alias("bin"), F.lit(0).cast("long").alias("offset"))
    for bins in settled:
        out = out.unionByName(bins)
    return out.withColumnRenamed("bin", "sequence_id")


def pack_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id and offset.

    Null and empty texts are the end id alone.  Only documents over ``size`` ids are cut.
    """
    with Stages(docs.sparkSession, "packing") as stages:
        rows = packed(pieces(docs, id_col, text_col, tokenizer, size, end_id), size, stages)
        return rows.withColumn("piece", F.col("piece").cast("int")).withColumnRenamed("id", id_col)
