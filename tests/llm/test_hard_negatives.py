"""Hard negatives against scoring all pairs; the vectors are made up for the test."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cellstats.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def expected(rows, every):
    used = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, own, a in used:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in used if i != anchor and len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fit = [(i, -s) for s, i, label in scored if label != own and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out |= {(anchor, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(fit)}
    return out


def test_negatives_equal_all_pairs(spark, monkeypatch):
    r = random.Random(2)
    rows = [(i, [np.float32(r.gauss(0.2, 1)).item() for _ in range(6)], r.randrange(3)) for i in range(400)]
    rows += [(400 + k, rows[k % 5][1], k % 3) for k in range(60)]  # ties
    rows += [(500, None, 1), (501, [1.0] * 6, None), (502, [float("nan")] * 6, 1), (504, [float("inf")] * 6, 1), (505, [None] * 6, 1), (506, [0.0] * 6, 1),
             (510, [1.0, 2.0], 1), (511, [1.0, 2.0], 1), (512, [1.0, 1.0], 2), (520, [0.5] * 6, 9)]
    monkeypatch.setattr(hard, "TILE_ROWS", 50)
    monkeypatch.setattr(hard, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hard, "RUN_TILES", 2)
    frame = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    got = hard.hard_negatives(frame, "vec_id", "embedding", "label", F.col("vec_id") % 10 == 0).collect()
    want = expected(rows, 10)
    assert {tuple(g) for g in got} == want and len(got) == len(want) > 1000
    assert hard.hard_negatives(frame.limit(0), "vec_id", "embedding", "label", F.lit(True)).count() == 0


def test_strassen_is_exact():
    r = np.random.default_rng(1)
    for m, d, n, top in ((130, 129, 131, 1 << 20), (200, 257, 190, 1 << 27), (1, 0, 3, 9), (65, 66, 67, 1 << 45)):
        a, b = r.integers(-top, top, (m, d)), r.integers(-top, top, (d, n))
        assert (hard.strassen(a, b) == a @ b).all()


def test_shares_of_scores():
    scores = np.array([-101, -100, -1, 0, 1, 99, 101, 1 << 62])
    assert hard.share_of(scores, 30, True).tolist() == [-((-30 * int(s)) // 100) for s in scores]
    assert hard.share_of(scores, 90, False).tolist() == [90 * int(s) // 100 for s in scores]
