"""Document jobs against brute force over small rows made up for the tests."""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellstats.llm import decontamination, near_duplicates, packing, quality, sharding, token_counts
from cellstats.session import Stages

TEXT = "doc_id long, text string, source string"


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]


def edited(tokens, seed, edits):
    r, out = random.Random(seed), list(tokens)
    for _ in range(edits):
        out[r.randrange(len(out))] = "x%d" % r.randrange(10 ** 6)
    return out


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_duplicate_groups_equal_all_pairs(spark):
    base = words(1, 120)
    texts = [" ".join(edited(base, k, k % 9)) for k in range(60)] + [" ".join(words(k, 80)) for k in range(2, 30)]
    texts += ["A b C", "a B c", "a b", "", None, "  ", "One", texts[3].upper(), texts[5]] + [" ".join(edited(words(3, 400), k, 9)) for k in range(12)]
    rows = [(500 - i, t, "s") for i, t in enumerate(texts)]
    sets, root = {i: shingle_set(t) for i, t, _ in rows}, {i: i for i, _, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, TEXT), "doc_id", "text").collect()
    assert {tuple(r) for r in got} == {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], TEXT), "doc_id", "text").count() == 0


def test_rows_that_repeat_an_id_or_have_none(spark):
    rows = [(1, "a b c d e f", "s"), (1, "u v w x y z", "s"), (2, "a b c d e f", "s"), (3, "u v w x y z", "s"), (None, "a b c d e f", "s")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, TEXT), "doc_id", "text").collect()
    assert len(got) == 5 and {r.component_id for r in got if r.doc_id} == {1}


def test_leaks_are_found_when_copied_or_edited(spark):
    items = [(k, " ".join(words(900 + k, 40))) for k in range(5)] + [(8, ""), (9, None)]
    w = [words(900 + k, 40) for k in range(5)]
    docs = [(1, " ".join(words(1, 50) + w[0] + words(2, 50)), "s"), (2, " ".join(words(3, 90) + edited(w[1], 4, 3) + words(5, 9)), "s"),
            (3, " ".join(words(6, 300)), "s"), (4, " ".join(words(7, 60) + w[2][:8]), "s"), (5, "", "s"), (6, None, "s")]
    got = decontamination.leaks(spark.createDataFrame(docs, TEXT), "doc_id", "text", spark.createDataFrame(items, "item_id long, text string"), "item_id", "text")
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 0), (2, 1)}
    assert [(r.score, r.start_word, r.end_word) for r in got.where("doc_id = 1").collect()] == [(1.0, 50, 90)]


@pytest.mark.parametrize("step", [4, 5, 6])
def test_copies_with_an_edit_every_few_words_are_leaks(spark, step):
    item = words(950, 40)
    copy = ["x%d" % i if i % step == step - 1 else w for i, w in enumerate(item)]
    short = ["who", "wrote", "the", "book", "first"]
    docs = [(1, " ".join(words(1, 50) + copy + words(2, 50)), "s"), (2, " ".join(words(3, 20) + item), "s"), (3, " ".join(words(4, 60)), "s"),
            (4, " ".join(words(5, 20) + short[:3] + words(6, 20)), "s"), (5, "who wrote", "s"), (6, "but who wrote", "s")]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, "who wrote")], "item_id long, text string")
    got = decontamination.leaks(spark.createDataFrame(docs, TEXT), "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 1), (5, 3)}


def best_alignment(item, text):
    """The highest Smith-Waterman score of two word lists, cell by cell."""
    above, best = [0] * (len(text) + 1), 0
    for a in item:
        row = [0]
        for k, b in enumerate(text):
            row.append(max(0, above[k] + (2 if a == b else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return best


def test_with_all_seeds_the_leaks_are_those_of_aligning_all_pairs(spark, monkeypatch):
    """Items and texts share common phrases, so that many n-grams are no seeds by default."""
    monkeypatch.setattr(decontamination, "FEW", 3)
    r = random.Random(6)
    phrases = [words(970 + k, 5) for k in range(6)]
    items = [[w for _ in range(4) for w in r.choice(phrases) + words(r.random(), 2)] for _ in range(12)]
    docs = [words(k, 30) + edited(r.choice(items), k, r.randrange(9)) + [w for p in r.choices(phrases, k=4) for w in p] + words(-k, 20) for k in range(80)]
    want = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if best_alignment(item, text) >= 0.6 * 2 * len(item)}
    tables = (spark.createDataFrame([(d, " ".join(t), "s") for d, t in enumerate(docs)], TEXT), "doc_id", "text",
              spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"), "item_id", "text")
    found, default = ({(f.doc_id, f.item_id) for f in decontamination.leaks(*tables, **o).collect()} for o in ({"common": None}, {}))
    assert found == want and 40 < len(want) < 900
    assert default <= want and len(default) >= 0.9 * len(want)


def test_passages_copied_from_long_items_are_leaks(spark):
    long, longer = words(960, 59), words(961, 500)
    docs = [(1, " ".join(words(1, 50) + long[10:40] + words(2, 50)), "s"), (2, " ".join(words(3, 300) + longer[200:450]), "s"),
            (3, " ".join(longer[470:] + words(4, 30)), "s"), (4, " ".join(words(5, 60) + long[:12] + words(6, 60) + longer[:12]), "s")]
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(longer))], "item_id long, text string")
    got = decontamination.leaks(spark.createDataFrame(docs, TEXT), "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id, r.start_word, r.end_word) for r in got} == {(1, 1, 50, 80), (2, 2, 300, 550), (3, 2, 0, 30)}


def test_packing_places_every_piece_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = [(i, " ".join(words(i, i % 60)), "s") for i in range(200)] + [(900, "word " * 700, "s"), (901, None, "s"), (5, "again", "s")]
    rows = packing.pack_documents(spark.createDataFrame(docs, TEXT), "doc_id", "text", path, size=256).toPandas()
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    long = rows[rows.doc_id == 900].sort_values("piece")
    assert long.length.tolist()[1:] == [256] * (len(long) - 1) and long.start.tolist() == [0, *long.length.cumsum()[:-1]]
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) * 1.02 + 1


def test_shards_are_near_equal_and_gapless(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 900), "s") for i in range(3000)] + [(None, None, "s")], TEXT)
    rows = sharding.slotted_rows(docs, "doc_id", "text")
    second = sharding.rebalanced_map(sharding.first_map(spark, 7), rows, 7).cache()
    got = sharding.placed_rows(rows, second).toPandas()
    load = got.groupby("shard")["size"].sum()
    assert len(got) == 3001 and load.max() - load.min() < 900
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    third = sharding.rebalanced_map(second, rows, 8)
    moved = second.alias("a").join(third.alias("b"), "virtual_slot").where("a.shard != b.shard").count()
    assert third.agg(F.max("version"), F.countDistinct("shard")).first() == (3, 8) and moved < sharding.SLOTS / 3


def test_the_slot_map_is_kept_and_edited(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 900), "s") for i in range(6000)], TEXT)
    folder = Stages(spark, "slot_map_test").folder
    first = {r.virtual_slot: r for r in sharding.next_map(sharding.slotted_rows(docs.where("doc_id < 5500"), "doc_id", "text"), 7, folder).collect()}
    rows = sharding.slotted_rows(docs, "doc_id", "text")
    second = sharding.next_map(rows, 7, folder)
    load = [r.bytes for r in sharding.placed_rows(rows, second).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    second = second.collect()
    assert {r.version for r in first.values()} == {2} and {r.version for r in second} == {3} and len(second) == sharding.SLOTS
    assert sum(first[r.virtual_slot].shard != r.shard for r in second) < sharding.SLOTS / 10 and max(load) - min(load) < 900


def test_quality_model_learns_a_pair_of_features():
    """Neither feature alone says anything; only together do they (made-up rows)."""
    r = np.random.default_rng(3)
    x = r.integers(0, 2, (2000, 2)) * 2 - 1
    rows = [(np.array([0, 1, 2], np.int32), np.array([a, b, 1], np.float32)) for a, b in x]
    model = quality.fit(rows[:1500], (x[:1500].prod(axis=1) > 0).astype(np.float32), steps=600)
    score = model.score(np.concatenate([n for n, _ in rows[1500:]]), np.concatenate([v for _, v in rows[1500:]]), np.arange(501) * 3)
    assert ((score > 0.5) == (x[1500:].prod(axis=1) > 0)).mean() > 0.95
    w = model.weights
    pairs = sum(w[i, 1:] @ w[j, 1:] for i in range(3) for j in range(i))
    raw, _ = model.raw(np.arange(3), np.ones(3, np.float32), np.array([0, 3]))
    assert raw[0] == pytest.approx(model.bias + w[:3, 0].sum() + pairs, abs=1e-4)


def test_quality_scores_odd_texts():
    model = quality.FactorisationMachine(0.0, np.ones((quality.FEATURES, quality.FACTORS + 1), np.float32))
    parts = [model.score(*f) for f in quality.features(pa.array(["a b", "", None, "x" * 5000, "| ! 1"]))]
    assert np.isfinite(np.concatenate(parts)).all() and len(np.concatenate(parts)) == 5


def test_token_counts_equal_segmentation_of_each_word_alone(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = token_counts.UnigramModel(path)
    docs = [(1, "the theory of theatres, 日本 é", "s"), (2, "", "s"), (3, None, "s"), (4, "the the\nthe", "s")]
    want = {i: sum(model.counts([w])[0] for w in (t or "").split()) for i, t, _ in docs}
    got = token_counts.token_counts(spark.createDataFrame(docs, TEXT), "doc_id", "text", path).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want and want[4] == 3 * model.counts(["the"])[0]


def test_words_segmented_together_equal_each_segmented_letter_by_letter(monkeypatch):
    model = token_counts.UnigramModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = token_counts.sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
             if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
    score = {piece: -math.log(rank + 1) for rank, piece in enumerate(plain)}

    def tokens(word):
        word, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * model.byte, best[end - 1][1] - size)]
            ways += [(best[k][0] + score[word[k:end]], best[k][1] - 1) for k in range(end) if word[k:end] in score]
            best.append(max(ways))
        return -best[-1][1]

    r = random.Random(5)
    made_up = ["", "\0", "x" * 300, "\U0001f600é"] + ["".join(r.choices("theringosa,日é▁😀\0", k=r.randrange(1, 30))) for _ in range(400)]
    want = [tokens(w) for w in made_up]
    assert list(model.counts(made_up)) == want
    monkeypatch.setattr(token_counts, "LETTERS", 100)
    assert list(model.counts(made_up)) == want and len(model.counts([])) == 0
