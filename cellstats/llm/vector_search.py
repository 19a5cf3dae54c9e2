"""Nearest vectors by inner product: vantage-point trees over vectors of similar length.

A tree holds vectors whose lengths differ by less than ``BAND``.  Divided by the longest one's
length and with one more coordinate, sqrt(1 - |x|**2), all have length 1, and so has the query
divided by its own length.  The largest inner product then is the smallest distance, and the
triangle inequality holds.  A branch is skipped when its nearest possible vector is farther than
``factor`` times the distance of the k-th best so far: 1 is exact, less is faster.
"""

from __future__ import annotations

import functools
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstats.llm import files
from cellstats.session import Stages

SHARD_ROWS = 16_384  # vectors in a tree, about
BLOCK_QUERIES = 2_048  # queries that go through a tree together, about
TASKS = 20_000  # tasks that share the pairs of trees and query blocks, at most
LEAF = 128
BAND = 1.25  # the longest vector of a tree is less than so many times as long as the shortest
_ROUNDING = 1e-12  # of the largest possible score: more than two ways of summing it differ
_SHORTEST = 1e-150  # shorter lengths count as this one; their squares are no longer exact


def usable(vector: Column) -> Column:
    """Not null or all zero, and without null or non-finite components."""
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def _grow(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> tuple:
    """A leaf (rows,), or (vantage row, reach of the inner half, start of the outer half, inner, outer)."""
    if len(rows) <= LEAF:
        return (rows,)
    vantage = rows[rng.integers(len(rows))]
    distance = np.sqrt(((points[rows] - points[vantage]) ** 2).sum(axis=1))
    order, half = np.argsort(distance, kind="stable"), len(rows) // 2
    return (vantage, distance[order[half - 1]], distance[order[half]],
            _grow(points, rows[order[:half]], rng), _grow(points, rows[order[half:]], rng))


class _Search:
    """The best ``k`` of one tree for a block of queries, by score and then by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, own: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.ids, self.vectors, self.own, self.queries, self.factor = ids, vectors, own, queries, factor
        self.lengths = longest * np.maximum(_SHORTEST, np.sqrt((queries ** 2).sum(axis=1)))
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def _distance(self, at: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * score / self.lengths[at]))

    def visit(self, node: tuple, at: np.ndarray) -> None:
        """Take the queries ``at`` through a branch, each into its nearer half first."""
        if not len(at):
            return
        if len(node) == 1:
            rows, k = node[0], self.best.shape[1]
            score = self.queries[at] @ self.vectors[rows].T
            score[self.ids[rows] == self.own[at, None]] = -np.inf
            near = self.best[at, -1] - _ROUNDING * self.lengths[at]
            better = score.max(axis=1) >= near
            at, score, near = at[better], score[better], near[better]
            if score.shape[1] > k:
                near = np.maximum(near, np.partition(score, -k, axis=1)[:, -k] - _ROUNDING * self.lengths[at])
            # Matrix products round differently from block to block: what may be kept is summed again, the same way everywhere.
            query, row = np.nonzero((score >= near[:, None]) & (score > -np.inf))
            score = np.full(score.shape, -np.inf)
            score[query, row] = (self.queries[at[query]] * self.vectors[rows[row]]).sum(axis=1)
            ids = np.where(np.isfinite(score), self.ids[rows], np.iinfo(np.int64).max)
            score, ids = np.hstack([self.best[at], score]), np.hstack([self.found[at], ids])
            order = np.lexsort((ids, -score), axis=1)[:, :k]
            self.best[at], self.found[at] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)
            return
        vantage, reach, start, inner, outer = node
        distance = self._distance(at, self.queries[at] @ self.vectors[vantage])
        near = distance <= (reach + start) / 2
        self.visit(inner, at[near])
        self.visit(outer, at[~near])
        limit = self.factor * self._distance(at, self.best[at, -1]) + 1e-7  # what rounding adds to a distance near 0
        self.visit(outer, at[near & (start - distance <= limit)])
        self.visit(inner, at[~near & (distance - reach <= limit)])


def build_index(vectors: DataFrame, id_col: str, vector_col: str, folder: str) -> DataFrame:
    """Write a tree per shard under ``folder``; returns the list of trees: dimensions, band, shard, shards, file.

    All usable vectors are indexed; those that differ in dimensions or much in length are in different trees.  Save the
    list before searching: only the files on it count.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("dimensions"))
    rows = rows.withColumn("length", F.greatest(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.lit(_SHORTEST)))
    rows = rows.withColumn("band", F.floor(F.log("length") / math.log(BAND)))
    spaces = rows.groupBy("dimensions", "band").agg(F.max("length").alias("longest"), F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))

    def build(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        space = {c: table[c][0].as_py() for c in ("dimensions", "band", "shard", "shards", "longest")}
        points = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        scaled = points / space["longest"]
        spare = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        tree = _grow(np.column_stack([scaled, spare]), np.arange(len(ids)), np.random.default_rng(space["shard"]))
        file = files.new_file(folder, ".tree")
        files.write_bytes(file, pickle.dumps((ids[order], points, space["longest"], tree)))
        return pa.table({"dimensions": [space["dimensions"]], "band": [space["band"]], "shard": [space["shard"]], "shards": [space["shards"]], "file": [file]})

    return (rows.join(spaces, ["dimensions", "band"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
            .groupBy("dimensions", "band", "shard").applyInArrow(build, "dimensions long, band long, shard long, shards long, file string"))


@functools.lru_cache(maxsize=1)
def _tree(file: str) -> tuple:
    return pickle.loads(files.read_bytes(file))


def search(index: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest of each query but itself: query_id, rank (from 1), vec_id, score (the inner product).

    Queries are stored in blocks, which go through every tree of their number of
    dimensions, and each query's finds are merged.  Only the names of blocks and trees are joined.
    Unusable queries get no rows; ties go to the smaller id.
    """
    asked = queries.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("dimensions"))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    stages = Stages(queries.sparkSession, "vector_search")
    folder = f"{stages.folder}/blocks"

    def store(table: pa.Table) -> pa.Table:
        own = table["id"].to_numpy()
        file = files.new_file(folder, ".queries")
        files.write_bytes(file, pickle.dumps((own, table["vector"].combine_chunks().flatten().to_numpy().reshape(len(own), -1))))
        return pa.table({"dimensions": [table["dimensions"][0].as_py()], "queries": [file]})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(*(c.to_pylist() for c in batch.columns)):
                own, asked = pickle.loads(files.read_bytes(block))
                ids, points, longest, tree = _tree(file)
                run = _Search(ids, points, longest, own, asked, k, factor)
                run.visit(tree, np.arange(len(own)))
                hit = np.isfinite(run.best)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(own, hit.sum(axis=1)), run.found[hit], run.best[hit])],
                                                 ["query_id", "vec_id", "score"])

    stored = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("dimensions", "block").applyInArrow(
        store, "dimensions long, queries string")
    work = stages.save(index.join(stored, "dimensions").select("file", "queries"), "work", keep=True)
    # A stated number of tasks: the rows are too small for Spark to tell how much work they stand for.
    found = work.repartition(max(1, min(work.count(), TASKS))).mapInArrow(find, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
