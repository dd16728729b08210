"""Nearest neighbours against brute force."""

import numpy as np

from kestrel.llm import neighbours
from kestrel.llm.neighbours import chi_square_quantile, nearest


def test_quantile():
    assert abs(chi_square_quantile(0.95, 2) - 5.991) < 0.01 and abs(chi_square_quantile(0.99, 8) - 20.09) < 0.01


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 900)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    r = np.random.default_rng(1)
    x = r.normal(size=(3000, 32)) + 2 * r.normal(size=(20, 32))[r.integers(0, 20, 3000)]
    x[1000:1600] = x[0]  # a hot vector
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest(df, df.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 10)
        score[q] = -9
        want = np.lexsort((np.arange(3000), -score))[:5].tolist()
        own = sorted((a for a in got if a["query_id"] == q), key=lambda a: a["rank"])
        assert [a["rank"] for a in own] == [1, 2, 3, 4, 5]
        hits += len({a["vec_id"] for a in own} & set(want))
        if q == 0 or 1000 <= q < 1600:
            assert [a["vec_id"] for a in own] == want
    assert hits / 300 > 0.97


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]),
            (8, [1.0, 2.0, 3.0]), (9, [-1.0, 0.0]), (None, [1.0, 0.0]), (0, [1.0, 0.0])]
    df = spark.createDataFrame([(*x, 1) for x in rows], "`v.id` long, v array<float>, score int")
    got = nearest(df, df, id_col="v.id", vector_col="v").collect()
    assert {(a[0], a[1], a[2]) for a in got} == {(0, 1, 1), (0, 2, 9), (1, 1, 0), (1, 2, 0), (1, 3, 9), (9, 1, 1), (9, 2, 0), (9, 3, 0)}
    assert nearest(df.where("false"), df, id_col="v.id", vector_col="v").count() == 0
