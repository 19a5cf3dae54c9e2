"""Spelling variants: words one letter apart, each led back to the form that is much more common.

Words that differ by one inserted, deleted or replaced letter have letter multisets that differ
in at most two entries.  Seen as a binary vector over (letter, how many of it came before), that
is a Hamming distance of two.  The vector is partitioned into ``PARTS`` and every choice of all
parts but two is enumerated as a signature (PartEnum): two differences touch two parts at most, so
near words share a signature exactly.  Words that share one are verified by their edit distance.

Every table here has a row or more per word.  Their files are small for what they hold, and a word's
signatures are many times its size, so Spark would take them for small enough to broadcast.  All
joins are merge joins by hint: no table passes through the driver.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.llm.text_arrays import mix
from cellstats.session import Stages

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 8
PART_CHARACTERS = 1 << 20  # text searched at once
HELD_WORDS = 200_000  # different words a task counts before it passes them on

_LOWER = {c: c + 32 for c in range(65, 91)}
_LEFT_OUT = np.array(list(itertools.combinations(range(PARTS), 2)))


def word_runs(text: str, letters: str = LETTERS) -> Iterator[list[str]]:
    """The maximal runs of letters in ``text``, a part of a long text at a time."""
    runs, start = re.compile(f"[{letters}]+"), 0
    while start < len(text):
        inside = runs.match(text, start + PART_CHARACTERS)
        end = inside.end() if inside else start + PART_CHARACTERS
        yield runs.findall(text, start, end)
        start = end


def word_counts(docs: DataFrame, text_col: str, letters: str = LETTERS) -> DataFrame:
    """word (A-Z in lower case) and n, its occurrences in all texts; null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def words() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array([w.translate(_LOWER) for w in held], pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                for runs in word_runs(text.as_py() or "", letters):
                    held.update(runs)
                if len(held) > HELD_WORDS:
                    yield words()
        yield words()

    return (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def signatures(words: list[str]) -> np.ndarray:
    """A row of signatures per word, one for each two parts left out."""
    parts = np.zeros((len(words), PARTS), np.uint64)
    codes = np.fromiter((ord(c) for w in words for c in sorted(w)), np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    place = np.arange(len(codes))
    first = np.ones(len(codes), bool)
    first[1:] = (codes[1:] != codes[:-1]) | (word[1:] != word[:-1])
    earlier = place - np.maximum.accumulate(np.where(first, place, 0))
    entry = mix((codes << np.uint64(32)) + earlier.astype(np.uint64) + np.uint64(1))
    np.add.at(parts, (word, (entry >> np.uint64(7)).astype(np.int64) % PARTS), entry)
    kept = parts.sum(axis=1, dtype=np.uint64)[:, None] - parts[:, _LEFT_OUT].sum(axis=2, dtype=np.uint64)
    return mix(kept + np.arange(len(_LEFT_OUT), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def near_words(words: DataFrame, stages: Stages) -> DataFrame:
    """All ordered pairs (word, near) that differ by one letter, with both counts (n, near_n); ``words`` has word and n."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = signatures(batch.column(0).to_pylist()).view(np.int64)
            at = pa.array(np.repeat(np.arange(len(rows)), rows.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(rows.reshape(-1)), *(c.take(at) for c in batch.columns)], ["signature", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "signature long, word string, n long")
    x, y = signed.alias("x"), signed.alias("y")
    one_apart = (F.abs(F.length("x.word") - F.length("y.word")) <= 1) & (F.levenshtein("x.word", "y.word", 1) == 1)
    pairs = x.join(y.hint("merge"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.word") < F.col("y.word")) & one_apart).select(
        F.col("x.word").alias("word"), F.col("y.word").alias("near"), F.col("x.n").alias("n"), F.col("y.n").alias("near_n")).distinct()
    pairs = stages.save(pairs, "pairs", keep=True)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("near_n").alias("n"), F.col("n").alias("near_n")))


def spelling_variants(docs: DataFrame, text_col: str, letters: str = LETTERS, least_letters: int = 6, least_uses: int = 5,
                      times: int = 5) -> DataFrame:
    """Per word: word, form, root, n, n_near and form_n.

    Words are runs of ``letters`` with A-Z in lower case, at least ``least_letters`` long and used
    ``least_uses`` times.  ``form`` is the near word used most (of equal ones the first in
    code-point order), if it is used ``times`` times as often; else null.  ``root`` is where the
    forms lead in the end: the word itself if it has none.  An empty table has no words.
    """
    if times < 2:
        raise ValueError("a form must be used at least twice as often, or forms could lead in a circle")
    with Stages(docs.sparkSession, "spelling") as stages:
        words = stages.save(word_counts(docs, text_col, letters).where((F.length("word") >= least_letters) & (F.col("n") >= least_uses)), "words", keep=True)
        best = near_words(words, stages).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        rated = words.join(best.hint("merge"), "word", "left")
        common = -F.col("best.less") >= F.col("n") * times
        forms = stages.save(rated.select("word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                         F.when(common, -F.col("best.less")).alias("form_n")), "forms", keep=True)
        # Every pass doubles how far a word has followed its forms; each form is used several times as often as the last.
        roots, step = stages.save(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots_0", keep=True), 0
        while True:
            onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            further = roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
            step += 1
            further = stages.save(further, f"roots_{step}", keep=True)
            roots = further.drop("moved")
            if further.where("moved").isEmpty():
                break
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
