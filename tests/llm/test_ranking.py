"""Ranked search against a scan of all documents, on made-up texts."""

import math
import random
import re

import pytest

from kestrel.llm import ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")]


def _scan(docs, items, k=10):
    own = [(i, _words(t)) for i, t in docs if i is not None and _words(t)]
    n_docs, length, out = len(own), sum(len(w) for _, w in own), []
    for item, text in items:
        scores = []
        for doc, words in own:
            m = 25 + 75 * len(words) * n_docs // length
            score = 0
            for t in _words(text):
                tf, df = words.count(t), sum(t in w for _, w in own)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [32_768, 7])
def test_equals_scan(spark, monkeypatch, block):
    r = random.Random(4)
    vocabulary = ["the", "THE", "Été", "été", "日本", "a1", "x", "don't", "É", "　", *"bcdefghijklmnop"]
    text = lambda n: r.choice([" ", ", ", "\n"]).join(r.choices(vocabulary, [9] * 3 + [1] * (len(vocabulary) - 3), k=n))
    docs = [(i, text(r.choice([0, 1, 2, 5, 30, 200]))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(60)] + [(300, None), (301, ""), (None, "the x"), (302, "the " * 5000)]
    items = [(i, text(r.choice([0, 1, 4, 12]))) for i in range(30)]
    monkeypatch.setattr(ranking, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", 11 if block == 7 else 5000)
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, n int")
    asked = spark.createDataFrame([*items, items[3], (40, None), (None, "x")], "item_id long, text string")
    got = ranking.rank(table, asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _scan(docs, items)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank(table.where("false"), asked).count() == 0
    assert ranking.rank(table, asked.where("false")).count() == 0
