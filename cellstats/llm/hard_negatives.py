"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Vectors become whole numbers and are stored in tiles; anchors in blocks of the same form.  A task
takes one block and a run of tiles, multiplies them by Strassen's method and keeps heaps: per anchor
the best rows of its label, and in a second pass, per positive, the best rows of other labels within
its window of scores.  Heaps of different tasks merge into the final ones, so what is shuffled is
file names and heaps, never vectors or scores of all pairs.
"""

from __future__ import annotations

import functools
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstats.llm import files
from cellstats.session import Stages

TILE_ROWS = 2048
BLOCK_ANCHORS = 512
RUN_TILES = 8  # tiles that a block of anchors goes through at a time
TASKS = 20_000  # tasks that share the work, at most
SCALE = 256
LARGEST = 1 << 28  # whole components beyond this count as this, so that scores fit 64 bits
_LEAF = 64
_EXACT = float(1 << 53)  # doubles hold whole numbers up to here


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of quarters instead of eight.

    Odd sizes are padded with zeros.  Sums of quarters may wrap around at 64 bits, which cancels
    out: the result is exact wherever it fits 64 bits.
    """
    (m, d), n = a.shape, b.shape[1]
    if min(m, d, n) <= _LEAF:
        largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * d
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < _EXACT else a @ b
    a = np.pad(a, ((0, m % 2), (0, d % 2)))
    b = np.pad(b, ((0, d % 2), (0, n % 2)))
    (i, k), j = (s // 2 for s in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Heap:
    """The ``k`` best (score, id) of each of ``rows`` rows: higher scores first, then smaller ids."""

    def __init__(self, rows: int, k: int):
        self.k, self.worst = k, np.full(rows, np.iinfo(np.int64).min)
        self.row, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def merge(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Add a tile: a matrix of scores, which of them count, and the ids of its columns."""
        least = self.worst
        if len(ids) > self.k:
            counted = np.where(allowed, scores, np.iinfo(np.int64).min)
            least = np.maximum(least, np.partition(counted, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(allowed & (scores >= least[:, None]))
        row, score, id_ = (np.concatenate(x) for x in ((self.row, row), (self.score, scores[row, column]), (self.id, ids[column])))
        order = np.lexsort((id_, ~score, row))
        row = row[order]
        first = np.searchsorted(row, row)
        kept = np.arange(len(row)) - first < self.k
        self.row, self.score, self.id = row[kept], score[order][kept], id_[order][kept]
        last = np.flatnonzero(np.arange(len(row)) - first == self.k - 1)
        self.worst[row[last]] = score[order][last]


def share_of(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of whole scores, rounded up or down without leaving 64 bits."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + (rest * percent + (99 if up else 0)) // 100


def _stored(arrays: dict[str, np.ndarray], folder: str) -> str:
    raw = io.BytesIO()
    np.savez(raw, **arrays)
    file = files.new_file(folder, ".npz")
    files.write_bytes(file, raw.getvalue())
    return file


def _loaded(file: str) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(files.read_bytes(file))) as arrays:
        return dict(arrays)


@functools.lru_cache(maxsize=1)
def _block(file: str) -> dict[str, np.ndarray]:
    return _loaded(file)


def _tiles(rows: DataFrame, size: int, folder: str) -> DataFrame:
    """Write ``rows`` (id, label, vector) in files of at most ``size`` rows of one length: dimensions, file."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(k).to_numpy() for k in range(2))
            lengths = batch.column(2).value_lengths().to_numpy()
            for d in np.unique(lengths):
                at = np.flatnonzero(lengths == d)
                vectors = batch.column(2).take(pa.array(at)).flatten().to_numpy().reshape(len(at), d)
                names = [_stored({"ids": ids[part], "labels": labels[part], "vectors": vectors[k:k + size]}, folder)
                         for k in range(0, len(at), size) for part in [at[k:k + size]]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), d, np.int64)), pa.array(names)], ["dimensions", "file"])

    return rows.mapInArrow(write, "dimensions long, file string")


def _mined(work: DataFrame, find: Callable[[str, dict, Iterator[dict]], list], schema: str) -> DataFrame:
    """The columns that ``find`` returns for each row's ``block`` of anchors and its run of ``tiles``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, tiles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                columns = find(block, _block(block), map(_loaded, tiles))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if names[k] == "block" else pa.int64()) for k, c in enumerate(columns)], names)

    # A stated number of tasks: the rows are too small for Spark to tell how much work they stand for.
    return work.select("block", "tiles").repartition(max(1, min(work.count(), TASKS))).mapInArrow(mine, schema)


def usable(label: Column, vector: Column) -> Column:
    """A label, and a vector without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return label.isNotNull() & vector.isNotNull() & ~bad


def hard_negatives(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, anchors: Column, positives: int = 5,
                   negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Rows anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``anchors`` is the condition on ``vectors`` that anchors meet.  A score is the inner product of
    the vectors' whole components, floor(256 * x).  For each anchor and each of its best
    ``positives`` other rows of the same label come the best ``negatives`` rows of other labels
    that score from ``least`` to ``most`` percent of the positive.  Ties go to the smaller id.

    Rows without an id or label, or with a null, NaN or infinite component, take no part; vectors
    of different lengths never meet.  Rows that repeat an id are candidates each, but one anchor,
    the smallest by label and vector.
    """
    label, vector = F.col(label_col), F.col(vector_col)
    whole = F.transform(vector.cast("array<double>"), lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    used = F.col(id_col).isNotNull() & usable(label, vector)
    fields = [F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), whole.alias("vector")]
    rows = vectors.where(used).select(*fields)
    asked = vectors.where(used & anchors).select(*fields).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def best_positives(name: str, block: dict, tiles: Iterator[dict]) -> list:
        heap = Heap(len(block["ids"]), positives)
        for tile in tiles:
            same = (block["labels"][:, None] == tile["labels"]) & (block["ids"][:, None] != tile["ids"])
            heap.merge(strassen(block["vectors"], tile["vectors"].T), same, tile["ids"])
        return [[name] * len(heap.row), heap.row, block["ids"][heap.row], heap.id, heap.score]

    def with_positives(found: pa.Table) -> pa.Table:
        name = found["block"][0].as_py()
        more = {c: found[c].to_numpy() for c in ("anchor", "place", "positive_id", "positive_score")}
        return pa.table({"old": [name], "block": [_stored(_loaded(name) | more, folder)]})

    def best_negatives(name: str, block: dict, tiles: Iterator[dict]) -> list:
        at, scores = block["anchor"], block["positive_score"]
        low, high = share_of(scores, least, True)[:, None], share_of(scores, most, False)[:, None]
        heap = Heap(len(at), negatives)
        for tile in tiles:
            found = strassen(block["vectors"], tile["vectors"].T)[at]
            other = (block["labels"][:, None] != tile["labels"])[at]
            heap.merge(found, other & (found >= low) & (found <= high), tile["ids"])
        return [block["ids"][at[heap.row]], block["place"][heap.row], block["positive_id"][heap.row], heap.id, scores[heap.row], heap.score]

    with Stages(vectors.sparkSession, "hard_negatives") as stages:
        folder = stages.path("files")
        tiles = stages.save(_tiles(rows, TILE_ROWS, folder), "tiles")
        blocks = stages.save(_tiles(asked, BLOCK_ANCHORS, folder), "blocks").withColumnRenamed("file", "block")
        runs = tiles.withColumn("run", F.pmod(F.xxhash64("file"), F.lit(-(-tiles.count() // RUN_TILES) or 1))).groupBy("dimensions", "run").agg(
            F.collect_list("file").alias("tiles"))
        work = stages.save(blocks.join(runs, "dimensions"), "work")  # names only

        # ``anchor`` is the anchor's place in its block, ``place`` the positive's among the anchor's best.
        nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
        found = _mined(work, best_positives, "block string, anchor long, anchor_id long, positive_id long, positive_score long")
        found = found.withColumn("place", F.row_number().over(nearest).cast("long")).where(F.col("place") <= positives)
        ready = stages.save(found.groupBy("block").applyInArrow(with_positives, "old string, block string"), "ready")
        best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
        work = stages.save(work.withColumnRenamed("block", "old").join(ready, "old"), "ready_work")
        mined = _mined(work, best_negatives,
                       "anchor_id long, place long, positive_id long, negative_id long, positive_score long, negative_score long")
        return stages.save(mined.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "mined", keep=True)
