"""Benchmark leaks in training texts: rare n-gram seeds, then Smith-Waterman alignment.

Every n-gram of a test item is a seed unless more than a share of ``COMMON`` of the texts, and more than ``FEW``, have it;
of those, the rarest one in each run of ``WINDOW`` successive n-grams is.  A copy with a word
replaced or left out here and there keeps ``NGRAM`` words in a row somewhere if it scores ``LEAK``
or more, and so shares a seed with the item unless all that it keeps is common.  Around each hit
the passage is aligned with the whole item, word by word, if it has enough of the item's words;
that finds paraphrased and edited copies as well as exact ones.  Of long items a passage of
``PASSAGE`` words is a copy too, however small its share of the item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellstats.llm import text_arrays
from cellstats.session import Stages

NGRAM = 3
WINDOW = 4
COMMON = 0.01
FEW = 1000
SHORT = 4  # fewer words than these in common are no copy, unless they are all of the text and the item
LEAK = 0.6  # share of the best possible alignment score from which a passage is a leak
PASSAGE = 20  # matching words from which a passage is a leak whatever the item's length; an edit takes away half a word
BLOCK_WORDS = 1_000_000  # benchmark words held against the corpus at a time
MATCH, MISMATCH, GAP = 2, -1, -1


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and bounds, and n-gram hashes and bounds."""
    starts, ends, bounds = text_arrays.words(data, offsets)
    word = text_arrays.span_hashes(data, starts, ends)
    return word, bounds, *text_arrays.shingles(word, bounds, NGRAM)


def item_words(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per item with words: item_id, its word hashes and its n-gram hashes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, grams = [], []
            for _, data, offsets in text_arrays.text_blocks(batch.column(1)):
                word, bounds, gram, firsts = _ngrams(data, offsets)
                words += [w.view(np.int64) for w in np.split(word, bounds[1:-1])]
                grams += [g.view(np.int64) for g in np.split(gram, firsts[1:-1])]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, kind), pa.array(grams, kind)], ["item_id", "words", "grams"])

    kind = benchmark.schema[id_col].dataType.simpleString()
    return benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string")).mapInArrow(
        split, f"item_id {kind}, words array<long>, grams array<long>").where(F.size("words") > 0)


def _text_counts(docs: DataFrame, text_col: str, grams: np.ndarray) -> dict[int | None, int]:
    """In how many texts each of ``grams`` (sorted) occurs; under None, how many texts there are."""
    shared = docs.sparkSession.sparkContext.broadcast(grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, total, rows = shared.value, np.zeros(len(shared.value), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, data, offsets in text_arrays.text_blocks(batch.column(0)):
                _, _, gram, firsts = _ngrams(data, offsets)
                at, hits = _lookup(grams, gram)
                text = np.searchsorted(firsts, hits, "right")
                total += np.bincount(np.unique(text * len(grams) + at) % len(grams), minlength=len(grams))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([*grams[seen].view(np.int64).tolist(), None], pa.int64()), pa.array([*total[seen].tolist(), rows], pa.int64())],
                                         ["gram", "texts"])

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts"))
    return dict(map(tuple, counts.collect()))  # at most one row per benchmark n-gram of the block


def _lookup(known: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``grams`` are known (second), and where (first)."""
    maybe = np.zeros(1 << 20, bool)
    maybe[known & np.uint64((1 << 20) - 1)] = True
    hits = np.flatnonzero(maybe[grams & np.uint64((1 << 20) - 1)])
    at = np.minimum(np.searchsorted(known, grams[hits]), len(known) - 1)
    right = known[at] == grams[hits]
    return at[right], hits[right]


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment as a share of the item's highest score, and where in the passage it starts and ends."""
    width = len(passage)
    score, begin = np.zeros(width + 1, np.int64), np.arange(width + 1)
    best, steps = (0, 0, 0), np.arange(width + 1)
    for word in item:
        # Diagonal and upward moves first; a running maximum then takes in the gaps along the row.
        diagonal, up = score[:-1] + np.where(passage == word, MATCH, MISMATCH), score[1:] + GAP
        row, start = np.zeros(width + 1, np.int64), steps.copy()
        row[1:] = np.maximum(0, np.maximum(diagonal, up))
        start[1:] = np.where(row[1:] == 0, steps[1:], np.where(diagonal >= up, begin[:-1], begin[1:]))
        level = row - GAP * steps
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, steps, 0))
        score, begin = top + GAP * steps, start[source]
        if score.max() > best[0]:
            end = int(score.argmax())
            best = (int(score[end]), int(begin[end]), end)
    return best[0] / (MATCH * len(item)), best[1], best[2]


def _enough(length: int, least: float) -> float:
    """The score from which a passage is a copy of an item of ``length`` words."""
    return min(max(least, min(1.0, SHORT / length)), PASSAGE / length)


def leaks(docs: DataFrame, id_col: str, text_col: str, benchmark: DataFrame, item_id_col: str, item_text_col: str, least: float = LEAK,
          common: float | None = COMMON) -> DataFrame:
    """Every text and item of which it holds a copy: ``id_col``, item_id, score, start_word and end_word of the best passage.

    The score is 1 for an exact copy of the whole item, and less than ``least`` for a copied
    passage of a long one.  Items go through the corpus in blocks of bounded size.
    Items of fewer than ``SHORT`` words leak if they are a whole text.  Null and empty texts and items
    match nothing; repeated rows are judged one by one.

    ``common`` is the share of texts from which an n-gram is too common for a seed.  With None all
    n-grams of the items are seeds: every passage with three words of an item in a row is weighed,
    which finds copies of nothing but common phrases too, and takes longer.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    item_kind = benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, item_id {item_kind}, score double, start_word long, end_word long"
    with Stages(spark, "decontamination") as stages:
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        items = item_words(benchmark, item_id_col, item_text_col).withColumn("part", F.spark_partition_id())
        items = stages.save(items, "items")
        parts = items.groupBy("part").agg(F.sum(F.size("words")).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
        own = Window.partitionBy("part").orderBy("item_id", "words")
        items = stages.save(items.join(parts, "part").withColumn(
            "block", F.floor((F.col("before") + F.sum(F.size("words")).over(own)) / BLOCK_WORDS)).drop("part", "before"), "blocks")
        found = [_block_leaks(docs, id_col, text_col, items.where(F.col("block") == b).orderBy("item_id").collect(), schema, least, common)
                 for b, in sorted(map(tuple, items.select("block").distinct().collect()))]
    out = spark.createDataFrame([], schema)
    for f in found:
        out = out.unionByName(f)
    return out


def _block_leaks(docs: DataFrame, id_col: str, text_col: str, items: list, schema: str, least: float, common: float | None) -> DataFrame:
    words = [np.array(i.words, np.int64).view(np.uint64) for i in items]
    grams = [np.array(i.grams, np.int64).view(np.uint64) for i in items]
    texts = _text_counts(docs, text_col, np.unique(np.concatenate(grams)))
    seeds: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for k, gram in enumerate(grams):
        count = np.array([texts.get(g, 0) for g in gram.view(np.int64).tolist()])
        there = np.flatnonzero(count)
        places = set(there[count[there] <= (np.inf if common is None else max(FEW, common * texts.get(None, 0)))].tolist())
        for first in range(max(1, len(gram) - WINDOW + 1)):
            near = there[np.searchsorted(there, first):np.searchsorted(there, first + WINDOW)]
            if len(near):
                places.add(int(near[count[near].argmin()]))
        for place in places:
            seeds[int(gram[place])].add((k, place))
    known = np.array(sorted(seeds), np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast((words, [i.item_id for i in items], known, [sorted(seeds[s]) for s in known.tolist()]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, item_ids, known, places = shared.value
        for batch in batches:
            rows: list[tuple] = []
            for row, data, offsets in text_arrays.text_blocks(batch.column(1)) if len(known) else ():
                word, bounds, gram, firsts = _ngrams(data, offsets)
                at, hits = _lookup(known, gram)
                text = np.searchsorted(firsts, hits, "right") - 1
                spots: dict[tuple[int, int], list[int]] = defaultdict(list)
                for t, seed, place in zip(text.tolist(), at.tolist(), (hits - firsts[text]).tolist()):
                    for item, own in places[seed]:
                        spots[t, item].append(place - own)
                for (t, item), begins in spots.items():
                    best, length, size = (0.0, 0, 0), len(words[item]), int(bounds[t + 1] - bounds[t])
                    enough = _enough(length, least)
                    if length < SHORT and size != length:
                        continue
                    for low, high in _joined(sorted(set(begins)), length):
                        low, high = max(0, low), min(size, high)
                        passage = word[bounds[t] + low:bounds[t] + high]
                        if min(np.isin(passage, words[item]).sum(), np.isin(words[item], passage).sum()) < enough * length:
                            continue
                        score, a, b = alignment(words[item], passage)
                        best = max(best, (score, low + a, low + b))
                    if best[0] >= enough:
                        rows.append((row + t, item_ids[item], *best))
            if rows:
                at, item, score, start, end = zip(*rows)
                yield pa.RecordBatch.from_pydict({id_col: batch.column(0).take(pa.array(at)), "item_id": pa.array(item), "score": pa.array(score),
                                                  "start_word": pa.array(start, pa.int64()), "end_word": pa.array(end, pa.int64())})

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(align, schema)


def _joined(begins: list[int], length: int) -> Iterator[tuple[int, int]]:
    """The passages to align: where the item would lie, and a quarter more on both sides; overlapping ones are one."""
    spare = length // 4 + 2
    low, high = begins[0] - spare, begins[0] + length + spare
    for begin in begins[1:]:
        if begin - spare > high:
            yield low, high
            low = begin - spare
        high = begin + length + spare
    yield low, high
