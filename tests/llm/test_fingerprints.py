"""Fingerprint groups against all pairs; the texts are made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash

from cellstats.llm import fingerprints

TEXT = "doc_id long, text string"


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] if len(w) >= 3 else [" ".join(w)] if w else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    """The smallest key that each key of ``values`` reaches over near values."""
    root = {i: i for i in values}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in values:
        for b in values:
            if a < b and near(values[a], values[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in values}


def changed(words, seed, edits):
    r, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[r.randrange(len(out))] = "x%d" % r.randrange(10 ** 6)
    return " ".join(out)


@pytest.mark.parametrize("crowded", [fingerprints.CROWDED, 3])
def test_groups_equal_all_pairs(spark, crowded):
    r = random.Random(4)
    long = ["".join(r.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [changed(long, k, k % 7) for k in range(120)] + [changed(long[:60], k, 1) for k in range(40)]
    texts += ["A b C", "a B c", "a b", "", None, " \t ", "One", "É é", "a b c d", texts[3].upper(), texts[5]]
    rows = [(900 - i, t) for i, t in enumerate(texts)]
    values = {i: plain_fingerprint(t) for i, t in rows}
    least = components(values, lambda x, y: (x ^ y).bit_count() <= 3)
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows, TEXT), "doc_id", "text", crowded=crowded).collect()
    assert {tuple(g) for g in got} == {(i, f"{values[i]:016x}", least[i]) for i in values} and len(got) == len(rows)
    assert len(set(least.values())) < len(rows) - 60  # there is something to link


def test_crowds_of_fingerprints_equal_all_pairs(spark):
    """Long lists of near and of far fingerprints: the way without comparing pairs finds the same groups."""
    r = random.Random(8)
    centre = r.getrandbits(64)
    values = {centre ^ sum(1 << b for b in set(r.choices(range(16, 64), k=k % 9))) for k in range(700)}
    values = {i: v for i, v in enumerate(sorted(values))}
    least = components(values, lambda x, y: (x ^ y).bit_count() <= 3)
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values.values()], "fingerprint long")
    lists = fingerprints._lists(frame)
    with fingerprints.Stages(spark, "test") as stages:
        none = spark.createDataFrame([], "a long, b long")
        links = fingerprints._links_in_crowds(lists, none, stages).collect()
    number = {int(np.uint64(v).view(np.int64)): i for i, v in values.items()}
    assert all((values[number[a]] ^ values[number[b]]).bit_count() <= 3 for a, b in links)
    joined = {(number[a], number[b]) for a, b in links}
    assert components({i: i for i in values}, lambda x, y: (x, y) in joined or (y, x) in joined) == least


def test_long_texts_are_taken_apart(monkeypatch):
    text = " ".join("w%d" % (k % 97) for k in range(3000))
    whole = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "PART_BYTES", 50)
    assert fingerprints.fingerprint(text) == whole == plain_fingerprint(text)
    assert fingerprints.fingerprint("a" * 120 + " b") == plain_fingerprint("a" * 120 + " b")


def test_odd_tables(spark):
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], TEXT), "doc_id", "text").count() == 0
    rows = [(None, "a b c", "f"), (7, "a b c", "g"), (7, "a b c", "g"), (None, "p q r s", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = fingerprints.fingerprint_groups(frame, "doc_id", "text").collect()
    assert sorted((g.doc_id or 0, g.component_id or 0) for g in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]
