"""Packing: every id in exactly one place, little padding, on made-up texts."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.packing import non_negative_least_squares, pack, pieces, plan, tokenizer


def test_least_squares():
    r = np.random.default_rng(2)
    a = r.integers(0, 3, (20, 60)).astype(float)
    x = np.where(r.random(60) < 0.2, r.random(60) * 9, 0)
    got = non_negative_least_squares(a, a @ x)
    assert (got >= 0).all() and np.abs(a @ got - a @ x).max() < 1e-6
    b = r.normal(size=20)
    got = non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ got)
    assert (got >= 0).all() and slope.max() < 1e-6 and np.abs(slope[got > 0]).max(initial=0) < 1e-6


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece_once(seed):
    r = np.random.default_rng(seed)
    h = r.integers(0, [3, 2000, 50, 1][seed], 65) * (r.random(65) < 0.7)
    h[0] = 0
    used = np.zeros(65, np.int64)
    for mixed, times in plan(h):
        assert times > 0 and sum(k * n for k, n in mixed.items()) <= 64
        for k, n in mixed.items():
            used[k] += n * times
    assert (used == h).all()


def test_few_pieces_fill_their_windows():
    h = np.zeros(65, np.int64)
    for k, n in {2: 6, 3: 12, 10: 6, 13: 6, 16: 6, 17: 12, 31: 6, 41: 6, 44: 6, 59: 6}.items():
        h[k] = n
    assert sum(times for _, times in plan(h)) == 24  # full windows; the longest first take 25


def test_long_runs():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for run in (" ", "\n", " \n", "\u3000", "\x85 ", ")", "a", "\x1c"):
        for before, after in (("", ""), ("x", "y"), (" ", "<|endoftext|>"), ("1", ")")):
            text = before + run * 3000 + after
            assert tokenizer().encode(text).tolist() == known.encode(text, add_special_tokens=False).ids
    for run in " \n)a":
        assert len(tokenizer().encode(run * 5_000_000 + "b")) > 1000


def test_every_id_has_one_place(spark):
    r = random.Random(5)
    words = "the quick <|endoftext|> naïve 12345 -- \n fox's jumps über 漢字".split(" ")
    rows = [(i, " ".join(r.choices(words, k=int(r.lognormvariate(5, 1))))) for i in range(900)] + [(1000, None), (1001, "")]
    df = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, length int").repartition(7)
    cut = pieces(df)
    got = pack(cut.withColumns({"_row": F.lit(1), "offset": F.lit("x")})).collect()  # names that clash
    assert list(got[0].asDict()) == [*cut.columns, "_row", "sequence_id", "offset"]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for x in got:
        docs[x["doc_id"]].append(x)
        sequences[x["sequence_id"]].append(x)
        assert len(x["ids"]) == 4 * x["length"]
    for i, text in rows:
        own = sorted(docs[i], key=lambda x: x["start"])
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(bytes(x["ids"]) for x in own), "<u4").tolist() == ids
        assert [x["start"] for x in own] == np.cumsum([0] + [x["length"] for x in own])[:-1].tolist()
        assert {x["doc_tokens"] for x in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda x: x["offset"])
        assert [x["offset"] for x in own] == np.cumsum([0] + [x["length"] for x in own])[:-1].tolist()
        assert own[-1]["offset"] + own[-1]["length"] <= 1024
    total = sum(x["length"] for x in got)
    assert total / (1024 * len(sequences)) > 0.95
    assert pack(pieces(df.where("false"))).count() == 0
