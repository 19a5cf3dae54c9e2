"""Spelling variants against comparing all pairs of words; the words are made up for the test."""

import random
from collections import Counter

import pytest

from cellstats.llm import spelling
from cellstats.session import Stages


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return out


def test_variants_equal_all_pairs(spark):
    r = random.Random(3)
    uses = Counter({"colour": 3000, "color": 9000, "colours": 500, "coloürs": 90, "colouurs": 90, "olours": 7, "aaaaaa": 800, "aaaaaaa": 100, "aaaaaab": 9,
                    "flavour": 40, "flavors": 5, "flavor": 40, "ÉcoleÉ": 30, "école×": 6})
    for _ in range(150):
        word = "".join(r.choices("abcde", k=r.randrange(5, 9)))
        uses[word] += r.choice([4, 5, 6, 40, 300])
    tokens = [w.upper() if r.random() < 0.1 and w.isascii() else w for w in uses.elements()]
    r.shuffle(tokens)
    texts = [r.choice([" ", "-", "1"]).join(tokens[k:k + 97]) for k in range(0, len(tokens), 97)] + ["", None]
    frame = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, n long")
    got = spelling.spelling_variants(frame, "text").collect()
    assert {tuple(g) for g in got} == expected(uses) and len(got) == len(expected(uses))
    assert max(len({g.form, g.root, g.word}) for g in got) == 3  # a form of a form


def test_no_table_of_words_is_broadcast(spark, capsys):
    texts = spark.createDataFrame([(" ".join(["colour"] * 50 + ["colours"] * 5),)], "text string")
    with Stages(spark, "test") as stages:
        words = stages.save(spelling.word_counts(texts, "text"), "words")
        saved = []
        stages.save = lambda df, name, keep=False: saved.append(df) or df
        spelling.near_words(words, stages)
    spelling.spelling_variants(texts, "text").explain()
    saved[0].explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_long_texts_and_empty_tables(spark, monkeypatch):
    text = "abc defg, hi " * 50
    monkeypatch.setattr(spelling, "PART_CHARACTERS", 5)
    assert [w for runs in spelling.word_runs(text) for w in runs] == ["abc", "defg", "hi"] * 50
    assert spelling.spelling_variants(spark.createDataFrame([], "text string"), "text").count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "text string"), "text", times=1)
