"""Near-duplicates against all pairs, and signatures against weighted Jaccard."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import minhash
from kestrel.llm.components import components
from kestrel.llm.minhash import drop_near_duplicates, near_duplicates, signatures


def test_signatures_estimate_weighted_similarity():
    r = np.random.default_rng(3)
    size = 4096
    for spread in (1, 9):
        x, y = (r.integers(0, spread + 1, 300) + r.random(300).round(1) * (spread > 1) for _ in range(2))
        y = np.where(r.random(300) < 0.7, x, y)
        value = r.integers(1, 2**63, 300, dtype=np.uint64)
        parts = [np.flatnonzero(w > 0) for w in (x, y)]
        sig = signatures(value[np.concatenate(parts)], np.repeat([0, 1], [len(p) for p in parts]),
                         np.concatenate([x[parts[0]], y[parts[1]]]).astype(float), 3, size)
        want = np.minimum(x, y).sum() / np.maximum(x, y).sum()
        assert abs((sig[0] == sig[1]).mean() - want) < 4 * np.sqrt(want * (1 - want) / size)
        assert not sig[2].any()


def all_pairs(rows, similarity=0.8):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[\w']+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    name = {i: i for i in sets}

    def find(i):
        while name[i] != i:
            i = name[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                name[y] = x
    return {i: find(i) for i in sets}


def test_classes_equal_all_pairs(spark):
    r = random.Random(8)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows = []
    for base in range(40):
        text = r.choices(words, k=r.choice([3, 40, 300, 800]))
        for copy in range(r.choice([1, 1, 2, 5, 60 if base == 7 else 3])):
            other = list(text)
            for _ in range(int(len(text) * r.choice([0, 0.002, 0.01, 0.05]))):
                other[r.randrange(len(other))] = r.choice(words)
            rows.append((len(rows), " ".join(other)))
    rows += [(900, None), (901, ""), (902, "?!"), (903, "One"), (904, "one!")]
    r.shuffle(rows)
    df = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, bands int").repartition(6)
    got = near_duplicates(df).collect()
    want = all_pairs(rows)
    assert {x["doc_id"]: x["class_id"] for x in got} == want
    assert all(x["kept"] == (x["doc_id"] == want[x["doc_id"]]) for x in got) and len(got) == len(rows)


@pytest.mark.parametrize("block", [1024, 32])
def test_edited_copies_without_a_common_original(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(3000)]
    base, rows = r.choices(words, k=300), []
    for i in range(300):  # most pairs lie just below or above the similarity asked for
        other = list(base)
        for k in r.sample(range(300), r.choice([3, 4, 5])):
            other[k] = r.choice(words)
        rows.append((i, " ".join(other)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {x["doc_id"]: x["class_id"] for x in got} == all_pairs(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "A B C D E F"), (3, None)],
                               "`x.y` long, id string")
    assert {tuple(x) for x in near_duplicates(df, "x.y", "id").collect()} == {(1, 1, True), (2, 1, False), (3, 3, True)}
    assert near_duplicates(df.where("false"), "x.y", "id").count() == 0
    kept = drop_near_duplicates(df.withColumn("_gone", F.lit(2)), "x.y", "id")
    assert kept.columns == ["x.y", "id", "_gone"] and sorted(x[0] or 0 for x in kept.collect()) == [0, 1, 1, 3]


def test_components_of_chains_and_stars(spark):
    r = random.Random(1)
    order = r.sample(range(100), 100)
    links = [(order[k], order[k + 1]) for k in range(60)] + [(order[70], order[k]) for k in range(71, 90)] + [(5, 5)]
    got = {x[0]: x[1] for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: min(order[:61]) for i in order[:61]} | {i: min(order[70:90]) for i in order[70:90]}
    assert got == want
