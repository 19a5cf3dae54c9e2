"""Near-duplicate texts: a signature-coordinate inverted join, confirmed on full shingle sets.

Every distinct shingle set gets a MinHash signature of ``COORDINATES`` values.  Texts whose
Jaccard similarity is at least 0.75 agree in about three quarters of them, and in fewer than
``MATCHES`` with probability 1e-6.  Candidates come from an inverted table of
(coordinate, value) postings; a pair is checked on its full shingle sets when its signatures
agree often enough, and linked when ``100 * |A and B| >= 75 * |A or B|``.

What keeps the join small:

* texts with equal shingle sets are one entry from the start;
* values that no other text has are left out, and texts with fewer than ``MATCHES`` values left
  have no partner;
* postings are ordered from rare to frequent values.  Two texts that agree in ``MATCHES`` places
  also agree in the first ``values - MATCHES + 1`` of either, so the frequent rest is skipped;
* within a posting list texts are first compared with a few leaders each, and lists whose texts
  are then all connected are done.  Only texts still apart are compared with each other, and
  only if both have enough shingles that other texts have too.

Defined results: texts without words have no shingles and no links.  Rows that repeat an id
belong to one component.  Rows without an id take no part: their component is null.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstats.llm import text_arrays
from cellstats.llm.components import connected_components
from cellstats.session import Stages

COORDINATES = 48
MATCHES = 21
LEADERS = 4  # leaders that each posting list offers, and at most as many that a text is checked against
_LANES = COORDINATES // 8

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_arrays.text_blocks(column):
        starts, ends, bounds = text_arrays.words(data, offsets)
        hashes, firsts = text_arrays.shingles(text_arrays.span_hashes(data, starts, ends), bounds, words)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield np.unique(hashes[a:b])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each set in every coordinate, as 32-bit numbers; empty sets are all 0."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), COORDINATES), np.uint32)
    full = np.flatnonzero(sizes)
    if len(full):
        joined = np.concatenate([sets[i] for i in full])
        firsts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        for k, m in enumerate(_MULTIPLIERS):
            out[full, k] = np.minimum.reduceat(joined * m, firsts) >> np.uint64(32)
    return out


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int = 5) -> DataFrame:
    """Per row: id, n_shingles, a 128-bit key of the shingle set (set_a, set_b) and its signature."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, parts, held = [], [], 0
            for s in shingle_sets(batch.column(1), words):
                sets.append(s)
                held += len(s)
                if held > 1 << 18:
                    parts.append((sets, _signatures(sets)))
                    sets, held = [], 0
                    parts[-1] = _summary(*parts[-1])
            parts.append(_summary(sets, _signatures(sets)))
            n, a, b, signature = (np.concatenate(x) for x in zip(*parts))
            lanes = np.ascontiguousarray(signature.astype(np.uint8)).view(np.int64).reshape(-1, _LANES)
            values = pa.array(signature.reshape(-1).view(np.int32))
            offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(a), pa.array(b), pa.ListArray.from_arrays(offsets, values),
                 *(pa.array(np.ascontiguousarray(lanes[:, k])) for k in range(_LANES))],
                ["id", "n_shingles", "set_a", "set_b", "signature", *(f"lane{k}" for k in range(_LANES))])

    lanes = "".join(f", lane{k} long" for k in range(_LANES))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        sketch, f"id {docs.schema[id_col].dataType.simpleString()}, n_shingles long, set_a long, set_b long, signature array<int>{lanes}")


def _summary(sets: list[np.ndarray], signature: np.ndarray) -> tuple[np.ndarray, ...]:
    n = np.array([len(s) for s in sets], np.int64)
    key = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (
        lambda s: s.sum(dtype=np.uint64), lambda s: text_arrays.mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))]
    return n, *key, signature


def _agreements(a: str, b: str) -> Column:
    """In how many coordinates two signatures agree, by their lowest bytes: never less than the truth."""
    def differing(k: int) -> Column:
        x = F.col(f"{a}.lane{k}").bitwiseXOR(F.col(f"{b}.lane{k}"))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return F.lit(COORDINATES) - functools.reduce(operator.add, map(differing, range(_LANES)))


def _postings(entries: DataFrame) -> DataFrame:
    """The postings that can bring a text together with a partner: key, id and the signature's lanes.

    A key is a coordinate and its value.  Of a text's values that others share, ordered from rare
    to frequent, all but the last ``MATCHES - 1`` are posted.
    """
    posted = entries.select("id", F.posexplode("signature").alias("k", "v")).select(
        "id", F.shiftleft(F.col("k").cast("long"), 32).bitwiseOR(F.col("v").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key"))
    shared = posted.join(posted.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1"), "key")
    own = Window.partitionBy("id")
    return (shared.withColumn("values", F.count("*").over(own)).where(F.col("values") >= MATCHES)
            .withColumn("place", F.row_number().over(own.orderBy("texts", "key")))
            .where(F.col("place") <= F.col("values") - MATCHES + 1)
            .select("key", "id").join(entries.drop("signature"), "id"))


def _leader_pairs(posts: DataFrame) -> DataFrame:
    """Each text with the smallest id and the most similar ones among the leaders that its posting lists offer."""
    picks = [F.min("id"), *(F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(1, LEADERS))]
    leaders = (posts.groupBy("key").agg(*(p.alias(f"l{k}") for k, p in enumerate(picks)))
               .select("key", F.explode(F.array_distinct(F.array(*(f"l{k}" for k in range(LEADERS))))).alias("leader")))
    offers = posts.select("key", "id").join(leaders, "key").where("leader != id").select("id", "leader").distinct()
    lanes = posts.drop("key").dropDuplicates(["id"])
    scored = (offers.join(lanes.alias("x"), "id").join(lanes.withColumnRenamed("id", "leader").alias("y"), "leader")
              .select(F.col("id").alias("a"), F.col("leader").alias("b"), _agreements("x", "y").alias("n")).where(F.col("n") >= MATCHES))
    own = Window.partitionBy("a")
    return (scored.withColumn("place", F.row_number().over(own.orderBy(F.desc("n"), F.xxhash64("b"))))
            .withColumn("smallest", F.min("b").over(own)).where((F.col("place") < LEADERS - 1) | (F.col("b") == F.col("smallest"))).select("a", "b"))


def _open_lists(posts: DataFrame, components: DataFrame) -> DataFrame:
    """The posting lists whose texts are in several components, with each list's largest component."""
    posts = posts.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = posts.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    return posts.join(mixed.where("parts > 1").select("key", "largest"), "key")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """The shingle sets of ``texts`` as arrays: id, shingles."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return texts.select("id", "text").mapInArrow(hashes, f"id {texts.schema['id'].dataType.simpleString()}, shingles array<long>")


def _remaining_links(open_lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) between texts of one posting list that are in different components.

    Of any such pair one text lies outside the list's largest component, so only those texts
    are held against the list, each pair in the first list that both are in.  A pair can't share
    more shingles than either text has in common with any text at all; a text with too few of
    those has no partner.  What is left is compared on the full sets within the join, so that
    only links leave it.
    """
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    own = (shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    common = sets.join(own, "id", "left").select("id", "shingles", (F.size("shingles") - F.coalesce("own", F.lit(0))).alias("common"))
    before = Window.partitionBy("id").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    rows = (open_lists.join(common.where(F.col("common") * 100 >= F.size("shingles") * percent), "id")
            .withColumn("earlier", F.collect_list("key").over(before)))
    x, y = rows.where("component != largest").alias("x"), rows.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    possible = F.least("x.common", "y.common") * (100 + percent) >= total * percent
    similar = F.size(F.array_intersect("x.shingles", "y.shingles")) * (100 + percent) >= total * percent
    return x.join(y, (F.col("x.key") == F.col("y.key")) & apart & possible & (_agreements("x", "y") >= MATCHES)
                  & ~F.arrays_overlap("x.earlier", "y.earlier") & similar).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; ``texts`` has id and text."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both) > 0
                    for x, y in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(check, f"a {kind}, b {kind}"))


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per input row: ``id_col``, n_shingles, component_id (the smallest id reachable over links) and kept.

    ``percent`` may be 75 or more; below that the signatures would have to agree less often.
    """
    if percent < 75:
        raise ValueError("similarities under 75 percent need longer signatures")
    with Stages(docs.sparkSession, "near_duplicates") as stages:
        all_rows = stages.save(sketches(docs, id_col, text_col, words), "sketches", keep=True)
        filled = all_rows.where("n_shingles > 0 and id is not null")
        sets = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("entry"))
        entries = filled.join(sets, ["set_a", "set_b"]).where("id = entry").drop("entry", "set_a", "set_b")
        posts = stages.save(_postings(entries), "postings")
        texts = stages.save(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                            .join(posts.select("id").distinct(), "id", "left_semi"), "texts")
        links = stages.save(confirmed(_leader_pairs(posts), texts, words, percent), "leader_links")
        first = connected_components(links, stages, "first")
        open_lists = stages.save(_open_lists(posts, first), "open_lists")
        sets_of_open = stages.save(_sets(texts.join(open_lists.select("id").distinct(), "id", "left_semi"), words), "open_sets")
        links = links.unionByName(_remaining_links(open_lists, sets_of_open, percent))
        # Rows of one set that differ in id, and ids that stand for several sets, are links too.
        entry = all_rows.select("id", "n_shingles", "set_a", "set_b").join(sets, ["set_a", "set_b"], "left")
        several = entry.where("n_shingles > 0 and id != entry").join(
            filled.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"), "id", "left_semi").select(F.col("id").alias("a"), F.col("entry").alias("b"))
        groups = stages.save(connected_components(links.unionByName(several), stages, "all"), "groups", keep=True)
        component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "entry")).otherwise(F.col("id"))
        return (entry.join(groups.withColumnRenamed("node", "entry"), "entry", "left")
                .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
                .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))
