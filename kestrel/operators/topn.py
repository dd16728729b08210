"""Top-N rankings: per key, per window, running, and global.

``row_number() <= n`` over a partition is planned by Spark as a
WindowGroupLimit: each task keeps only its local top n per partition key
before the shuffle, so even a hot key ships n rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import scan


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int,
          rank_col: str = "rk") -> DataFrame:
    """Keep the first ``n`` rows of each key under ``order`` (which must be a
    total order for a deterministic result) and number them 1..n. Without
    keys this is :func:`global_top_n`."""
    if not keys:
        return global_top_n(df, order, n, rank_col)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def global_top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rk") -> DataFrame:
    """Top ``n`` rows of the whole input: a per-partition top-n then a merge
    (TakeOrderedAndProject), never a full sort in one task."""
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so an unpartitioned window is harmless here.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def running_top_n(df: DataFrame, keys: list[str], order: str, value: str, n: int,
                  cols: list[str]) -> DataFrame:
    """After every row (in ``order``), each key's ``n`` best rows so far by
    ``value`` descending, earlier ``order`` winning ties. Rows with null
    ``value`` never rank but still report the current top.

    Output: one row per input row and rank held: keys, ``order`` of the
    current row, rk, ``top_<order>`` and ``cols`` of the ranked row.

    The key's rows are folded in order in Arrow batches per (key, bucket); the
    top-n carried in from earlier buckets comes from a small per-bucket
    summary, so a busy key is split across tasks.
    """
    b = scan.plan_buckets(df, order)
    x = b.assign(df, order)
    top_order = f"top_{order}"
    entry = T.StructType([T.StructField("v", T.DoubleType()), T.StructField("o", T.LongType())]
                         + [T.StructField(c, df.schema[c].dataType) for c in cols])
    best = F.struct(F.col(value).cast("double").alias("v"), F.col(order).cast("long").alias("o"),
                    *[F.col(c) for c in cols])

    # Best n rows of each (key, bucket), then the exclusive prefix per key.
    cand = (x.where(F.col(value).isNotNull())
            .withColumn("_r", F.row_number().over(
                Window.partitionBy(*keys, scan.BUCKET).orderBy(F.col(value).desc(), F.col(order))))
            .where(F.col("_r") <= n)
            .groupBy(*keys, scan.BUCKET).agg(F.collect_list(best).alias("_top")))
    # Every (key, bucket) needs a carry, also buckets holding only null values.
    cand = (x.select(*keys, scan.BUCKET).distinct()
            .join(cand, [*keys, scan.BUCKET], "left"))
    key_fields = [df.schema[k] for k in keys]
    carry_schema = T.StructType(key_fields + [
        T.StructField(scan.BUCKET, T.LongType()),
        T.StructField("_carry", T.ArrayType(entry))])

    def prefix(pdf):
        import pandas as pd
        pdf = pdf.sort_values(scan.BUCKET)
        held, out = [], []
        for bkt, top in zip(pdf[scan.BUCKET], pdf["_top"]):
            out.append(list(held))
            if top is not None:
                held = sorted(held + [dict(e) for e in top],
                              key=lambda e: (-e["v"], e["o"]))[:n]
        res = pdf[keys + [scan.BUCKET]].copy()
        res["_carry"] = out
        return pd.DataFrame(res)

    carry = cand.groupBy(*keys).applyInPandas(prefix, carry_schema)

    out_schema = T.StructType(key_fields + [
        T.StructField(order, T.LongType()), T.StructField("rk", T.IntegerType()),
        T.StructField(top_order, T.LongType())]
        + [T.StructField(c, df.schema[c].dataType) for c in cols])

    def fold(pdf):
        import bisect

        import pandas as pd
        pdf = pdf.sort_values(order, kind="stable")
        c0 = pdf["_carry"].iloc[0]
        # Held entries sort as (-value, order): best first, earlier wins ties.
        held = [] if c0 is None else sorted(
            (-e["v"], e["o"], tuple(e[c] for c in cols)) for e in c0)
        vals = pdf[value].to_numpy(dtype="float64", na_value=float("nan"))
        ords = pdf[order].to_numpy(dtype="int64")
        extra = [pdf[c].tolist() for c in cols]
        out_order, out_rk, out_top = [], [], []
        out_cols = [[] for _ in cols]
        for i in range(len(vals)):
            v = vals[i]
            if v == v:
                bisect.insort(held, (-v, int(ords[i]), tuple(x[i] for x in extra)))
                if len(held) > n:
                    held.pop()
            o = int(ords[i])
            for rk, (_, ho, hc) in enumerate(held, start=1):
                out_order.append(o)
                out_rk.append(rk)
                out_top.append(ho)
                for j, cv in enumerate(hc):
                    out_cols[j].append(cv)
        res = pd.DataFrame({order: out_order, "rk": out_rk, top_order: out_top,
                            **{c: out_cols[j] for j, c in enumerate(cols)}})
        for k in keys:
            res.insert(0, k, pdf[k].iloc[0])
        return res[[f.name for f in out_schema.fields]]

    sel = list(dict.fromkeys([*keys, scan.BUCKET, order, value, *cols, "_carry"]))
    if b.count == 1:
        # One range: nothing is carried in.
        joined = x.withColumn("_carry", F.lit(None).cast(T.ArrayType(entry)))
    else:
        joined = scan._attach(x, carry, [*keys, scan.BUCKET])
        joined = joined.drop(scan.JOIN_KEY)
    return joined.select(*sel).groupBy(*keys, scan.BUCKET).applyInPandas(fold, out_schema)
