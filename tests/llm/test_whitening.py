"""Whitening against numpy over made-up vectors, with odd rows among them."""

import numpy as np
import pytest

from kestrel.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


def _rows(n=400, dims=7):
    r = np.random.default_rng(3)
    data = (r.normal(size=(n, 4)) @ r.normal(size=(4, dims)) + r.normal(size=(n, dims)) * 0.2).round(1)
    data[: n // 3] = data[0]  # one vector holds a third of the rows
    rows = [(i, v.tolist(), None, 1) for i, v in enumerate(data.astype(np.float32))]
    odd = [None, [], [1.0] * 3, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims, [1e30] * dims]
    return rows + [(1000 + i, v, "odd", 1) for i, v in enumerate(odd)] + [rows[5]], data


@pytest.mark.parametrize("by_rows", [False, True])
def test_equals_numpy(spark, by_rows):
    rows, data = _rows()
    out, fit = whiten(spark.createDataFrame(rows, SCHEMA), components=5, by_rows=by_rows)
    assert out.columns == ["vec_id", "embedding", "x", "deviation", "whitened"]
    got = out.collect()
    assert sorted(r["vec_id"] for r in got) == sorted([*range(400), 5])

    x = {r[0]: tuple(int(np.floor(64 * float(c))) + 1_000_000 for c in r[1]) for r in rows if r[0] < 1000}
    fitted = np.array([x[r[0]] for r in rows if r[0] < 1000] if by_rows else sorted(set(x.values())))
    n, total = len(fitted), fitted.sum(axis=0)
    size, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert fit.n == n and fit.identity_error < 1e-9
    assert np.allclose(fit.explained, size[::-1][:5] / size.sum())
    for r in got:
        own = np.array(x[r["vec_id"]])
        assert int(r["deviation"]) == int(((n * own - total) ** 2).sum())
        expected = (own - total / n) @ axes[:, ::-1][:, :5] / np.sqrt(size[::-1][:5])
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected), atol=1e-8)


def test_without_variance(spark):
    rows, _ = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out, fit = whiten(df.where("false"))
    assert out.count() == 0 and fit.n == 0 and fit.identity_error is None
    out, fit = whiten(df.where("vec_id IN (0, 1, 1000)"))
    assert [tuple(r) for r in out.select("vec_id", "deviation", "whitened").orderBy("vec_id").collect()] == [(0, 0, []), (1, 0, [])]
    assert fit.n == 1 and fit.explained == []
