"""Grouped aggregates and their change-stream form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan


def group_agg(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """``GROUP BY keys`` with built-in aggregates: partial aggregation in
    every task, one shuffle by the keys."""
    return df.groupBy(*keys).agg(*aggs)


def retract_stream(df: DataFrame, keys: list[str], order: str, op: str, value: Column,
                   name: str = "value") -> DataFrame:
    """A running aggregate per key as changes: for each row (in ``order``),
    withdraw the key's previous result (op '-') and add the new one (op '+').
    The first row of a key only adds. Applying the changes in order leaves
    each key's final aggregate. ``op`` is count, sum, max or min."""
    b = scan.plan_buckets(df, order)
    x = scan.running(df, keys, [order], {"_new": (op, value), "_k": ("count", F.lit(1))},
                     buckets=b)
    x = scan.neighbours(x, keys, [order], ["_new"], lags=1, prefix="_r_", buckets=b)
    prev = F.col("_r_prev1__new")
    ch = F.explode(F.array(
        F.when(F.col("_k") > 1, F.struct(F.lit("-").alias("op"), prev.alias(name))),
        F.struct(F.lit("+").alias("op"), F.col("_new").alias(name))))
    return (x.select(*keys, order, ch.alias("c")).where(F.col("c").isNotNull())
            .select(*keys, order, "c.op", f"c.{name}"))


def redistribute(df: DataFrame, how: str, n: int | None = None, keys: list[str] | None = None
                 ) -> DataFrame:
    """Spread rows over ``n`` partitions: by key hash ('key') or evenly at
    random ('random')."""
    if how == "key":
        return df.repartition(n, *keys) if n else df.repartition(*keys)
    if how == "random":
        return df.repartition(n) if n else df.repartition()
    raise ValueError(f"unknown redistribution: {how}")
