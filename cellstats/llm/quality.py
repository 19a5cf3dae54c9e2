"""Text quality by a factorisation machine over hashed words and structure statistics.

A text's score adds a weight per feature and, for every pair of features, the product of their
short factor vectors.  All pairs together cost one pass over the features:
``sum over pairs = (|sum of v*x|**2 - sum of |v*x|**2) / 2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstats.llm import text_arrays

BUCKETS = 1 << 14  # hashed words
FACTORS = 8
TRAINING_ROWS = 20_000  # labelled texts that a model is fitted on at most
STEPS = 1_200  # gradient steps, however many rows there are
BATCH = 64  # rows in a step

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789", "line": b"\n",
    "stop": b".,;:", "shout": b"!?", "bar": b"|", "symbol": b"#$%&*+/<=>@\\^_`~", "bracket": b"()[]{}", "quote": b"\"'-",
}
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _k, _bytes in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _k
STATISTICS = len(_CLASSES) + 7
FEATURES = BUCKETS + STATISTICS


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(feature numbers, values, bounds) of runs of texts; every text has all statistics, an empty one only zeros."""
    for _, data, offsets in text_arrays.text_blocks(column):
        starts, ends, bounds = text_arrays.words(data, offsets)
        count, docs = np.diff(bounds), len(offsets) - 1
        doc = np.repeat(np.arange(docs), count)
        hashes = text_arrays.span_hashes(data, starts, ends)
        keys, times = np.unique(doc * BUCKETS + (hashes >> np.uint64(50)).astype(np.int64), return_counts=True)
        of, bucket = np.divmod(keys, BUCKETS)
        value = np.log1p(times)
        length = np.sqrt(np.bincount(of, value ** 2, docs))
        value /= length[of]

        size, words = np.maximum(1, np.diff(offsets)), np.maximum(1, count)
        kind = np.repeat(np.arange(docs), np.diff(offsets)) * (len(_CLASSES) + 1) + _CLASS_OF[data]
        shares = np.bincount(kind, minlength=docs * (len(_CLASSES) + 1)).reshape(docs, -1)[:, :-1] / size[:, None]
        top = np.zeros(docs)
        np.maximum.at(top, of, times)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        runs, run_bounds = text_arrays.shingles(hashes, bounds, 3)
        run_doc = np.repeat(np.arange(docs), np.diff(run_bounds))
        distinct = np.unique((runs & ~np.uint64(0xFFFFF)) | (run_doc.astype(np.uint64) & np.uint64(0xFFFFF)))
        fresh = np.bincount((distinct & np.uint64(0xFFFFF)).astype(np.int64), minlength=docs) / np.maximum(1, np.diff(run_bounds))
        table = np.column_stack([np.sqrt(shares), np.bincount(of, minlength=docs) / words, top / words, np.bincount(doc, same, docs) / words,
                                 1 - np.minimum(1, fresh), np.log1p(count) / 8, np.minimum(2, np.bincount(doc, ends - starts, docs) / words / 10), np.ones(docs)])
        table[count == 0] = 0

        number = np.concatenate([bucket, np.tile(BUCKETS + np.arange(STATISTICS), docs)])
        order = np.argsort(np.concatenate([of, np.repeat(np.arange(docs), STATISTICS)]), kind="stable")
        yield (number[order].astype(np.int32), np.concatenate([value, table.ravel()])[order].astype(np.float32),
               np.concatenate([[0], np.cumsum(np.bincount(of, minlength=docs) + STATISTICS)]))


@dataclass
class FactorisationMachine:
    """``weights`` has a row per feature: its own weight, then its factors."""
    bias: float
    weights: np.ndarray

    def raw(self, number: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of each row, and its sum of factor vectors."""
        scaled = self.weights[number] * value[:, None]
        total = np.add.reduceat(scaled, bounds[:-1], axis=0)
        squares = np.add.reduceat((scaled[:, 1:] ** 2).sum(axis=1), bounds[:-1])
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, total[:, 1:]

    def score(self, number: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(number, value, bounds)[0], -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS, rate: float = 0.05) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss, each over the next ``BATCH`` rows in random order."""
    rng = np.random.default_rng(5)
    weights = rng.normal(0, 0.02, (FEATURES, FACTORS + 1)).astype(np.float32)
    weights[:, 0] = 0
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model, seen = FactorisationMachine(float(np.log(share / (1 - share))), weights), np.full_like(weights, 1e-3)
    order = np.zeros(0, np.int64)
    for _ in range(steps if rows else 0):
        if len(order) < BATCH:
            order = np.concatenate([order, rng.permutation(len(rows))])
        batch, order = order[:BATCH], order[BATCH:]
        number, value = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
        sizes = np.array([len(rows[i][0]) for i in batch])
        raw, total = model.raw(number, value, np.concatenate([[0], np.cumsum(sizes)]))
        error = np.repeat((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch), sizes) * value
        slope = np.column_stack([error, error[:, None] * (np.repeat(total, sizes, axis=0) - weights[number, 1:] * value[:, None])])
        step = np.column_stack([np.bincount(number, s, FEATURES) for s in slope.T]) + 1e-6 * weights
        seen += step ** 2
        weights -= rate * step / np.sqrt(seen)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, usable: Column | None = None) -> FactorisationMachine:
    """Fit on the texts of at most ``TRAINING_ROWS`` labelled ids, chosen by a hash of the id.

    ``usable`` says which rows of ``labels`` may be learned from.  Only the sample's features meet
    in one task.  Without labels the model gives 0.5 to everything.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & (F.lit(True) if usable is None else usable))
    sample = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(TRAINING_ROWS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(number[a:b], value[a:b]) for number, value, bounds in features(batch.column(2)) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([p[0] for p in parts], pa.list_(pa.int32())),
                                              pa.array([p[1] for p in parts], pa.list_(pa.float32()))], ["id", "label", "number", "value"])

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("label", "ascending")])
        rows = list(zip(*(np.split(c.flatten().to_numpy(), c.offsets.to_numpy()[1:-1]) for c in (table[k].combine_chunks() for k in ("number", "value")))))
        model = fit(rows, table["label"].to_numpy().astype(np.float32))
        return pa.table({"bias": [model.bias], "weights": [model.weights.astype("<f4").tobytes()]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id").select("id", "label", "text")
            .mapInArrow(extract, f"id {kind}, label int, number array<int>, value array<float>"))
    fitted = rows.groupBy().applyInArrow(learn, "bias double, weights binary").first()  # one row of fixed size
    if fitted is None:
        return FactorisationMachine(0.0, np.zeros((FEATURES, FACTORS + 1), np.float32))
    return FactorisationMachine(fitted[0], np.frombuffer(fitted[1], "<f4").reshape(FEATURES, -1))


def with_scores(docs: DataFrame, text_col: str, model: FactorisationMachine, score_col: str = "score") -> DataFrame:
    """``docs`` and the score of each whole text, from 0 to 1; null texts are empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = FactorisationMachine(*shared.value)
        for column in texts:
            parts = [model.score(*f) for f in features(column)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(score, "double")(F.col(text_col).cast("string")))
