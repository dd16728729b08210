"""Whitening of embeddings: components without correlation, each of variance one.

Entries are counted in steps of 1/64, so that many vectors become equal. Equal vectors are
grouped first; each group counts once in the fit, or as often as it has rows. One pass sums
the entries, exactly in whole numbers, a second multiplies the centred vectors into their
covariance. Its eigenvectors turn each distinct vector once, and the rows take the result
of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.rows import col
from kestrel.session import stage

STEPS, SHIFT, COMPONENTS = 64, 1_000_000, 16
# Larger entries would leave the range of 64-bit sums.
LARGEST = 2.0**30
# A vector that holds more than this share of the rows is joined by broadcast; there are
# fewer than 1 / HOT of them, whatever the table's size.
HOT = 0.001


@dataclass
class Whitening:
    """n: vectors in the fit; variances: of the components kept, falling; explained: their
    shares of the whole variance; identity_error: largest entry by which the covariance of
    the whitened vectors differs from the identity (null without components)."""

    n: int
    variances: list[float]
    explained: list[float]
    identity_error: float | None


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _sums(vectors: DataFrame, column: str) -> list:
    """Weighted sum of each entry."""
    entries = vectors.select("weight", F.posexplode(column).alias("i", "entry"))
    rows = entries.groupBy("i").agg(F.sum(F.col("entry") * F.col("weight"))).collect()  # a row for each dimension
    return [total for _, total in sorted(rows)]


def _covariance(vectors: DataFrame, column: str, n: int, sums: list) -> np.ndarray:
    """Weighted covariance: every partition multiplies its centred vectors, Spark adds the products."""
    dims, total = len(sums), np.array(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((dims, dims))
        for batch in batches:
            centred = (_matrix(batch.column(0)) * n - total) / n
            product += centred.T @ (centred * batch.column(1).to_numpy()[:, None])
        yield pa.record_batch([pa.array(np.arange(dims, dtype=np.int32)), _lists(product)], names=["i", "products"])
    parts = vectors.select(column, "weight").mapInArrow(multiply, "i int, products array<double>")
    cells = (parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j")
             .agg(F.sum("product").alias("product")).toArrow())  # dims * dims rows
    out = np.zeros((dims, dims))
    out[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["product"].to_numpy()
    return out / n


def _turned(vectors: DataFrame, n: int, sums: list, matrix: np.ndarray) -> DataFrame:
    """Each distinct vector whitened, and its squared distance from the mean times n * n."""
    total = np.array(sums)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch.column(0)) * n - total
            exact = apart if np.abs(apart).max(initial=0) < 2.0**31 / len(total)**0.5 else apart.astype(object)
            deviation = pa.array([Decimal(int(d)) for d in (exact * exact).sum(axis=1)], pa.decimal128(38))
            yield pa.record_batch([*batch.columns, deviation, _lists(apart / n @ matrix)],
                                  names=["x", "weight", "hot", "deviation", "whitened"])
    return vectors.mapInArrow(turn, "x array<long>, weight long, hot boolean, deviation decimal(38,0), whitened array<double>")


def whiten(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS, by_rows: bool = False
           ) -> tuple[DataFrame, Whitening]:
    """The rows of df with ``whitened`` (array of double: up to ``components`` values, by
    falling variance) and ``deviation`` (decimal: the squared distance of the vector from the
    mean, in steps and times n * n, exact), and the fit. Equal vectors count once in the fit,
    or with ``by_rows`` as often as they occur.

    Rows are left out if their vector is null or empty, holds a null, a non-finite value or
    one beyond 2**30, or has another length than most (the longer one of equally frequent
    lengths). Directions without variance give no component, so one distinct vector alone
    gives empty arrays. Repeated rows stay. Columns of the two names are replaced.
    """
    v = F.col("v")
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST)) & (F.size(v) > 0)
    rows = (df.select(F.struct(*[col(c) for c in df.columns if c not in ("whitened", "deviation")]).alias("row"),
                      col(vector_col).cast("array<double>").alias("v"))
            .where(F.coalesce(usable, F.lit(False))))
    common = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, total = (common["dims"], common["count"]) if common else (0, 0)
    rows = rows.where(F.size("v") == dims).select("row", F.transform(v, lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))

    times = F.count(F.lit(1))
    vectors = stage(rows.groupBy("x").agg((times if by_rows else F.lit(1).cast("long")).alias("weight"),
                                          (times > total * HOT).alias("hot")), "distinct-vectors")
    n = vectors.agg(F.sum("weight")).first()[0] or 0
    sums = _sums(vectors, "x") or [0]
    kept, matrix, shares = np.zeros(0), np.zeros((len(sums), 0)), []
    if n:
        size, axes = np.linalg.eigh(_covariance(vectors, "x", n, sums))
        own = np.argsort(-size)[:components]
        own = own[size[own] > size.max() * len(sums) * 1e-12]
        kept, matrix, shares = size[own], axes[:, own] / np.sqrt(size[own]), (size[own] / size.sum()).tolist()
    turned = stage(_turned(vectors, max(n, 1), sums, matrix), "whitened-vectors")
    error = None
    if len(kept):
        error = float(np.abs(_covariance(turned, "whitened", n, _sums(turned, "whitened")) - np.eye(len(kept))).max())

    hot, other = F.broadcast(turned.where("hot").drop("weight", "hot")), turned.where("NOT hot").drop("weight", "hot")
    out = rows.join(hot, "x").unionByName(rows.join(hot.select("x"), "x", "left_anti").join(other, "x"))
    return out.select("row.*", "deviation", "whitened"), Whitening(n, kept.tolist(), shares, error)
