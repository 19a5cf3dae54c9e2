"""Near-duplicate texts by SimHash: fingerprints of 64 bits that differ in at most three.

A fingerprint has four segments of 16 bits.  Of three differing bits at most two fall into one
segment and its neighbours are then nearly clean, so there is always a segment without errors
whose next segment has at most one.  That pair of segments is the key of a list: the first one as
it is, the next one decoded to a codeword of the Golay code (23, 12), which takes one of 4,096
numbers.  A fingerprint is listed under its own codeword and under those that one changed bit
leads to, six at most, and two fingerprints of a list are compared if one of them is there by its
own codeword.

Lists longer than ``CROWDED`` are not compared within.  Their fingerprints are linked through the
values one bit away from them: two that share such a value differ in two bits at most, and a value
has at most 65 of them around it, so no group grows with the data.  Only fingerprints that
are then still apart from most of their list look two bits far.  Both ways are exact.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.llm.components import connected_components
from cellstats.session import Stages

BITS_APART = 3
CROWDED = 256  # longest list whose fingerprints are compared with each other
SEED = 42
PART_BYTES = 1 << 20  # text taken apart at once

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_runs(text: bytes, n: int) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists that overlap by ``n - 1`` words, so that each shingle is in one list."""
    start, last = 0, []
    while start < len(text):
        gap = _SPACE.search(text, start + PART_BYTES)
        end = gap.start() if gap else len(text)
        words = last + text[start:end].lower().split()
        yield words
        start, last = end, words[max(0, len(words) - n + 1):]


def fingerprint(text: str | None, n: int = 3) -> int:
    """Each bit by the majority of the text's ``n``-word shingles; 0 for a text without words."""
    ones, total, few = np.zeros(64, np.int64), 0, []
    for words in word_runs((text or "").encode(), n):
        if len(words) < n:
            few = words
            continue
        joined, ends = b" ".join(words), list(itertools.accumulate(len(w) + 1 for w in words))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[n - 1:])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(few), SEED) if few else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, n: int = 3) -> DataFrame:
    """Per row: id and fingerprint, a long with the same 64 bits."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), n) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        read, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def _nearest_codewords() -> np.ndarray:
    """The number of the codeword nearest to each 16-bit word followed by seven zeros.

    The Golay code is perfect: every 23-bit word has one codeword within three bits, and the
    remainder of dividing by the generator tells which bits differ.
    """
    def remainder(words: np.ndarray) -> np.ndarray:
        for k in range(22, 10, -1):
            words = np.where(words >> k & 1, words ^ (0b110001110101 << (k - 11)), words)  # x^11+x^10+x^6+x^5+x^4+x^2+1
        return words

    errors = np.array([sum(1 << k for k in at) for size in range(4) for at in itertools.combinations(range(23), size)])
    by_remainder = np.empty(1 << 11, np.int64)
    by_remainder[remainder(errors)] = errors
    words = np.arange(1 << 16) << 7
    return (words ^ by_remainder[remainder(words)]) >> 11  # the upper twelve bits tell codewords apart


_NEAREST = _nearest_codewords()


def listed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lists of fingerprints: list key, place in ``values``, and whether the codeword is the fingerprint's own."""
    out = []
    for k in range(4):
        exact, near = (values >> np.uint64(16 * s) & np.uint64(0xFFFF) for s in (k, (k + 1) % 4))
        near = near.astype(np.int64)
        own = _NEAREST[near]
        around = np.sort(_NEAREST[near[:, None] ^ (1 << np.arange(16))], axis=1)
        new = around != own[:, None]
        new[:, 1:] &= around[:, 1:] != around[:, :-1]
        place = np.nonzero(new)[0]
        code = np.concatenate([own, around[new]])
        place = np.concatenate([np.arange(len(values)), place])
        out.append(((k << 28) + (exact.astype(np.int64)[place] << 12) + code, place, np.arange(len(place)) < len(values)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _lists(values: DataFrame) -> DataFrame:
    """key, fingerprint and own: one row for each list that a fingerprint is in."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_values = batch.column(0).to_numpy().view(np.uint64)
            key, place, own = listed(all_values)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(all_values.view(np.int64)[place]), pa.array(own)], ["key", "fingerprint", "own"])

    return values.select("fingerprint").mapInArrow(post, "key long, fingerprint long, own boolean")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every value to the least one it is connected with: fewer links, same components."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, x, before[y])
        np.minimum.at(least, y, before[x])
        least = least[least]
    other = least != np.arange(len(nodes))
    return nodes[other], nodes[least[other]]


def _links_within(lists: DataFrame) -> DataFrame:
    """The links (a, b) that connect near fingerprints of each list; every list must be short."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        key, value, own = (rows.column(k).to_numpy() for k in range(3))
        a, b, at, step = [], [], np.arange(len(key)), 1
        while len(at := at[at + step < len(key)]) and len(at := at[key[at] == key[at + step]]):  # pairs ``step`` rows apart
            apart = np.bitwise_count((value[at] ^ value[at + step]).view(np.uint64))
            near = at[(apart <= BITS_APART) & (own[at] | own[at + step])]
            a.append(value[near])
            b.append(value[near + step])
            step += 1
        ends = spanning_links(np.concatenate(a), np.concatenate(b)) if a else (value[:0], value[:0])
        return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            key = rows.column(0).to_numpy()
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last list may go on in the next batch
            yield compare(rows.slice(0, whole))
            held = rows.slice(whole)
        if held is not None:
            yield compare(held)

    return lists.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _links_in_crowds(crowds: DataFrame, known: DataFrame, stages: Stages) -> DataFrame:
    """The links that connect near fingerprints of long lists, given the links ``known`` from short ones."""
    around = "transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i))"
    middles = stages.save(
        crowds.select("fingerprint").distinct().select("fingerprint", F.explode(F.expr(f"concat(array(fingerprint), {around})")).alias("middle"))
        .groupBy("middle").agg(F.collect_list("fingerprint").alias("near")), "middles")  # at most 65 each
    links = stages.save(known.unionByName(
        middles.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a != b").distinct()), "crowd_links", keep=True)
    components = connected_components(links, stages, "crowds")
    placed = crowds.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "key", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    largest = (placed.groupBy("key", "component").agg(F.count("*").alias("n"))
               .groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest")))
    apart = placed.join(largest, "key").where("component != largest").select("fingerprint").distinct()
    pairs = "flatten(transform(sequence(1, 63), i -> transform(sequence(0, i - 1), j -> fingerprint ^ shiftleft(1L, i) ^ shiftleft(1L, j))))"
    far = apart.select(F.col("fingerprint").alias("a"), F.explode(F.expr(pairs)).alias("middle"))
    return links.unionByName(far.join(middles, "middle").select("a", F.array_min("near").alias("b")).where("a != b").distinct())


def fingerprint_groups(docs: DataFrame, id_col: str, text_col: str, n: int = 3, crowded: int = CROWDED) -> DataFrame:
    """One row per input row: ``id_col``, fingerprint (16 hex digits) and component_id.

    Rows are linked when their fingerprints differ in at most three bits; component_id is the
    smallest id that a row reaches over links, its own included.  Texts that are null or have no
    words have fingerprint 0 and are linked like any other.  Rows that repeat an id are rows of
    their own; a row without an id takes part, and its component is null if no linked row has one.
    """
    with Stages(docs.sparkSession, "fingerprints") as stages:
        rows = stages.save(fingerprints(docs, id_col, text_col, n), "rows", keep=True)
        values = stages.save(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "values", keep=True)
        lists = stages.save(_lists(values), "lists")
        long = stages.save(lists.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("key"), "long_lists")
        if long.isEmpty():
            links = _links_within(lists)
        else:
            short = stages.save(_links_within(lists.join(long, "key", "left_anti")), "short_links")
            links = _links_in_crowds(lists.join(long, "key", "left_semi"), short, stages)
        groups = stages.save(connected_components(links, stages), "groups", keep=True)
    # One row per fingerprint: the smallest id of its component.
    linked = values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(firsts, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
