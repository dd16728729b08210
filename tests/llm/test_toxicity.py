"""Toxicity model: held-out accuracy on made-up texts, word hashes, odd rows."""

import random
import re

import numpy as np

from kestrel.llm.toxicity import drop_toxic, fit, score
from kestrel.llm.words import grams, word_hashes


def test_word_hashes_follow_words():
    texts = ["It's ONE two,two  one", "", "x" * 200_000 + " x", "Été été", "one", "two one" * 30_000]
    data = "".join(texts).encode()
    at = np.cumsum([0] + [len(t.encode()) for t in texts])
    h, row = word_hashes(np.frombuffer(data, np.uint8), at)
    lower = lambda s: "".join(c.lower() if c < "\x80" else c for c in s)
    words = [(lower(w), k) for k, t in enumerate(texts) for w in re.findall(r"[\w']+", t)]
    assert [k for _, k in words] == row.tolist()
    assert len(set(h.tolist())) == len({w for w, _ in words}) == len(set(zip(h.tolist(), (w for w, _ in words))))
    g, gr = grams(h, row, 2)
    assert len(g) == sum(max(np.sum(row == k) - 1, 0) for k in range(len(texts))) and g[0] != g[1]


def test_held_out_accuracy(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(500)]

    def text(toxic):  # "bad" words, and a pair that is toxic only together
        out = r.choices(words, k=r.randint(5, 200))
        if toxic:
            out.insert(r.randrange(len(out)), r.choice(["Nasty", "vile", "you lot"]))
        else:
            out.insert(r.randrange(len(out)), r.choice(["you", "lot", "fine"]))
        return " ".join(out)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(df, df.where("doc_id < 2000"))
    got = score(df.where("doc_id >= 2000"), model).collect()
    assert np.mean([(x["score"] >= 0.5) == (x["toxic"] == 1) for x in got]) > 0.97
    assert len(model.slots) < 20_000
    kept = drop_toxic(df, model)
    assert kept.columns == df.columns and 2100 < kept.count() < 2400


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None, None, 1.0), (1, "", None, 2.0), (1, "", 5, 3.0)],
                               "doc_id long, text string, toxic int, score double")
    model = fit(df, df)
    assert [x["score"] for x in score(df, model).collect()] == [0.5] * 3
    assert score(df.where("false"), model).count() == 0
