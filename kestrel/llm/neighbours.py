"""Approximate nearest neighbours by stable projections.

Vectors of unit length are projected to ``DIMS`` dimensions by a Gaussian matrix, and the
projections go into kd-trees, one for each shard of the data. A query takes the leaves in
order of their distance in the projection and verifies their vectors at full length. The
squared distance of a projection, divided by that of the vectors, follows a chi-square law,
so the search ends when a vector nearer than the k-th found would have shown up by then
with probability ``CERTAINTY``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.rows import col
from kestrel.session import stage

DIMS, CERTAINTY, LEAF = 8, 0.99, 64
# Vectors in one kd-tree, and queries that meet it together.
SHARD_ROWS, BLOCK_QUERIES = 16_384, 4_096


def chi_square_quantile(p: float, dims: int) -> float:
    """For an even number of dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree: the widest axis is halved at its median until LEAF rows are left."""
    todo, out = [np.arange(len(points))], []
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            out.append(own)
            continue
        axis = int(np.argmax(np.ptp(points[own], axis=0)))
        own = own[np.argpartition(points[own, axis], len(own) // 2)]
        todo += [own[:len(own) // 2], own[len(own) // 2:]]
    return out


def search(data: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows of data by cosine for each query, its own id left out: position
    of the query, id found, cosine. Ties go to the smaller id."""
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    matrix = np.random.default_rng(11).normal(size=(data.shape[1], DIMS))
    points, places = unit @ matrix, asked @ matrix
    leaves = _leaves(points)
    rows = np.full((len(leaves), LEAF), -1)
    for j, own in enumerate(leaves):
        rows[j, :len(own)] = own
    low = np.array([points[own].min(axis=0) for own in leaves])
    high = np.array([points[own].max(axis=0) for own in leaves])
    limit, out = chi_square_quantile(CERTAINTY, DIMS), []
    for first in range(0, len(asked), 256):
        own, place = asked[first:first + 256], places[first:first + 256]
        gap = np.maximum(np.maximum(low - place[:, None], place[:, None] - high), 0)
        gap = (gap**2).sum(axis=2)
        order = np.argsort(gap, axis=1)
        best = np.full((len(own), k), -np.inf)
        found = np.full((len(own), k), -1)
        live = np.arange(len(own))
        for step in range(len(leaves)):
            leaf = order[live, step]
            farthest = np.maximum(2 - 2 * best[live, -1], 0)  # squared distance of the k-th found
            on = gap[live, leaf] <= limit * farthest + 1e-9
            live, leaf = live[on], leaf[on]
            if not len(live):
                break
            near = rows[leaf]
            score = np.round(np.einsum("qd,qnd->qn", own[live], unit[near]), 12)
            score[(near < 0) | (ids[near] == query_ids[first + live][:, None])] = -np.inf
            score = np.concatenate([best[live], score], axis=1)
            near = np.concatenate([found[live], near], axis=1)
            keep = np.lexsort((ids[near], -score), axis=1)[:, :k]
            best[live], found[live] = np.take_along_axis(score, keep, 1), np.take_along_axis(near, keep, 1)
        query, nth = np.nonzero(np.isfinite(best))
        row = found[query, nth]
        a, b = queries[first + query], data[row]
        exact = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        out.append((query + first, ids[row], exact))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
            ) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``
    (both have the two columns named; ids are whole numbers), except the row of the
    query's own id: query_id, rank from 1, the id, score (double). Ties go to the smaller id.

    Vectors that are null, empty, all zero, or hold null or non-finite values take no part,
    nor do rows without an id; those of different lengths never meet.
    """
    def valid(df: DataFrame) -> DataFrame:
        v = F.col("v")
        return (df.select(col(id_col).cast("long").alias("id"), col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & F.coalesce(
                    F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0),
                    F.lit(False)))
                .withColumn("dims", F.size(v)))
    # Of equal vectors, no more than k + 1 can be among the nearest of any query.
    equal = Window.partitionBy("v").orderBy("id")
    data = stage(valid(vectors).withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth"), "vectors")
    asked = stage(valid(queries).dropDuplicates(["id"]), "queries")
    shards, blocks = -(-data.count() // SHARD_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    keys = ["dims", "shard", "block"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        def read(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            v = t["v"].combine_chunks()
            return t["id"].to_numpy(), v.flatten().to_numpy().reshape(len(v), -1)
        names = ["query_id", id_col, "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        (ids, own), (query_ids, asked_own) = read(left), read(right)
        query, found, score = search(own, ids, asked_own, query_ids, k)
        return pa.table([query_ids[query], found, score], names=names)
    name = "`" + id_col.replace("`", "``") + "`"
    pairs = (spread(data, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(spread(asked, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(run, f"query_id long, {name} long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), col(id_col)))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", col(id_col), "score")
