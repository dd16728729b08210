"""Ordered computations (running aggregates, neighbours) that stay parallel
when a key is hot or when there is no key at all.

A plain ``Window.partitionBy(key).orderBy(order)`` sorts every row of a key in
one task, and an unpartitioned window puts the whole table in one task. Both
fail at scale when one key holds a large share of the rows. Here the first
order column is cut into ranges ("buckets") at approximate quantiles, so
that each bucket holds about ``kestrel.scan.rowsPerBucket`` rows of the
whole table. Each
(key, bucket) is scanned as its own window partition, and a small per-bucket
summary, scanned in bucket order, supplies the carry from earlier buckets:

    result(row) = combine(carry(key, bucket), in_bucket_scan(row))

A bucket can never hold more rows than the whole table has in that range, so
a hot key is split across as many tasks as its range spans. With a single
bucket (small inputs) the summary and join are skipped and the plan is the
plain window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET_CONF = "kestrel.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 4_000_000
MIN_ROWS_PER_BUCKET = 50_000
BUCKET = "_bkt"


@dataclass(frozen=True)
class Buckets:
    """Ranges of an order column: equal width from ``lo``, or bounded by
    ``splits`` (ascending) taken from approximate quantiles. ``rows``: how many
    rows there were when the ranges were planned."""
    lo: int
    width: int
    count: int
    splits: tuple | None = None
    rows: int = 0

    def column(self, col: str | Column) -> Column:
        """Range number as an expression (equal-width ranges only)."""
        c = F.col(col) if isinstance(col, str) else col
        return F.floor((c - F.lit(self.lo)) / F.lit(self.width)).cast("long")

    def assign(self, df: DataFrame, col: str, out: str = BUCKET) -> DataFrame:
        """Add the range number of ``col`` as column ``out``. Quantile
        ranges are looked up by binary search in the JVM (Bucketizer)."""
        if self.splits is None:
            return df.withColumn(out, self.column(col))
        from pyspark.ml.feature import Bucketizer
        tmp = "_bq_in"
        edges = [float("-inf"), *self.splits, float("inf")]
        bz = Bucketizer(splits=edges, inputCol=tmp, outputCol=out, handleInvalid="keep")
        x = bz.transform(df.withColumn(tmp, F.col(col).cast("double")))
        return x.withColumn(out, F.col(out).cast("long")).drop(tmp)


ONE_RANGE = Buckets(0, 1 << 62, 1)
RANGES_CONF = "kestrel.scan.ranges"


def plan_buckets(df: DataFrame, col: str, mode: str | None = None) -> Buckets:
    """Ranges of ``col`` holding about ``kestrel.scan.rowsPerBucket`` rows
    each (and at least one range per core for inputs of some size).

    One small aggregate gives the row count and value range (three numbers
    come back to the driver). When more than one range is needed, a second
    pass cuts them at approximate quantiles of ``col`` (``mode`` "quantile",
    the default), so a burst of values in a narrow range does not make one
    range hold a large share of the rows (one cut point per range comes
    back). "width" cuts equal-width ranges instead."""
    spark = df.sparkSession
    target = int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))
    mode = mode or spark.conf.get(RANGES_CONF, "quantile")
    st = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                F.count(F.lit(1)).alias("n")).first()
    if not st or st["n"] == 0 or st["lo"] is None:
        return Buckets(0, 1, 1)
    lo, hi, n = int(st["lo"]), int(st["hi"]), int(st["n"])
    cores = spark.sparkContext.defaultParallelism
    nb = max(-(-n // max(1, target)), min(cores, n // MIN_ROWS_PER_BUCKET))
    nb = max(1, nb)
    if nb > 1 and mode == "quantile":
        cuts = df.approxQuantile(col, [i / nb for i in range(1, nb)], 1.0 / (4 * nb))
        splits = tuple(sorted({float(c) for c in cuts if c is not None}))
        splits = tuple(c for c in splits if float(lo) < c <= float(hi))
        if splits:
            return Buckets(lo, 1, len(splits) + 1, splits, n)
    width = max(1, -(-(hi - lo + 1) // nb))
    count = (hi - lo) // width + 1
    return Buckets(lo, width, count, rows=n)


GROUPS_PER_RANGE = 16


def split_by_size(df: DataFrame, keys: list[str], order: str, counted: DataFrame | None = None
                  ) -> list[tuple[DataFrame, Buckets]]:
    """``df`` in one or two parts, each with the ranges for its scans by ``keys``.

    Most keys have few rows. They are scanned whole (:data:`ONE_RANGE`), so steps over the same
    keys share one shuffle. Only rows of hot keys are cut into ranges of ``order``.

    Hot keys are found by counting the rows of hash groups of keys, so what is shuffled for it
    doesn't grow with the number of keys. A group with more than a quarter of a range's rows is
    taken for hot, with any other key in it. If ``df`` is costly to compute, ``counted`` can have
    about the same keys and order values: its rows are counted instead."""
    counted = df if counted is None else counted
    b = plan_buckets(counted, order, "width")
    if b.count == 1:
        return [(df, ONE_RANGE)]
    group = F.pmod(F.xxhash64(*keys), F.lit(GROUPS_PER_RANGE * b.count))
    sizes = counted.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    hot = [r["group"] for r in sizes.where(F.col("n") > b.rows / (4 * b.count)).collect()]
    if not hot:
        return [(df, ONE_RANGE)]
    return [(df.where(~group.isin(hot)), ONE_RANGE), (df.where(group.isin(hot)), plan_buckets(counted, order))]


JOIN_KEY = "_jk"


def range_key(keys: list[str]) -> Column:
    """One struct column of (keys, bucket). Rows are partitioned by it for
    the in-range windows and the per-range carry is joined on it, so the
    large side is shuffled once; struct equality also matches null keys."""
    return F.struct(*[F.col(k) for k in keys], F.col(BUCKET))


def _attach(df: DataFrame, summary: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join a per-(key, bucket) summary back onto the rows (which carry
    ``JOIN_KEY``) by the same struct key. The rows are partitioned by it
    already; Spark broadcasts the summary when it is small."""
    keys = [c for c in cols if c != BUCKET]
    s = summary.withColumn(JOIN_KEY, range_key(keys)).drop(*cols)
    if JOIN_KEY not in df.columns:
        df = df.withColumn(JOIN_KEY, range_key(keys))
    return df.join(s, JOIN_KEY, "left")


_COMBINE_OP = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


def _agg(op: str, e: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[op](e)


def _combine(op: str, carry: Column, inb: Column) -> Column:
    if op == "sum":
        return (F.when(carry.isNull(), inb).when(inb.isNull(), carry)
                .otherwise(carry + inb))
    if op == "count":
        return F.coalesce(carry, F.lit(0)) + inb
    if op == "max":
        return F.greatest(carry, inb)
    return F.least(carry, inb)


def running(df: DataFrame, keys: list[str], order: list[str],
            aggs: dict[str, tuple[str, Column]], exclusive: bool = False,
            peers: bool = False, buckets: Buckets | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output name to ``(op, expr)`` with op one of sum, count,
    max, min (max/min also work on structs, giving max_by/min_by). Inclusive
    frames cover rows up to and including the current one; ``exclusive``
    frames cover rows strictly before it (by the first order column when it is
    the only one, so equal values are all excluded). With ``peers`` (single
    order column) an inclusive frame also covers rows with an equal value.
    ``buckets`` reuses a range plan (see :func:`plan_buckets`) made for the
    same order column, or :data:`ONE_RANGE` when no key is known to have many
    rows; by default one is planned here.
    """
    b = buckets or plan_buckets(df, order[0])
    x = b.assign(df, order[0]).withColumn(JOIN_KEY, range_key(keys))
    w = Window.partitionBy(*(keys if b is ONE_RANGE else [JOIN_KEY])).orderBy(*order)
    if exclusive and len(order) == 1:
        wf = w.rangeBetween(Window.unboundedPreceding, -1)
    elif exclusive:
        wf = w.rowsBetween(Window.unboundedPreceding, -1)
    elif peers and len(order) == 1:
        wf = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        wf = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, (op, e) in aggs.items():
        x = x.withColumn(name, _agg(op, e).over(wf))
    if b.count == 1:
        return x.drop(BUCKET, JOIN_KEY)

    summary = b.assign(df, order[0]).groupBy(*keys, BUCKET).agg(
        *[_agg(op, e).alias(name) for name, (op, e) in aggs.items()])
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, BUCKET,
        *[_agg(_COMBINE_OP[op], F.col(name)).over(ws).alias(f"_c_{name}")
          for name, (op, _) in aggs.items()])
    x = _attach(x, summary, [*keys, BUCKET])
    for name, (op, _) in aggs.items():
        x = x.withColumn(name, _combine(op, F.col(f"_c_{name}"), F.col(name)))
    return x.drop(BUCKET, JOIN_KEY, *[f"_c_{n}" for n in aggs])


def neighbours(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
               lags: int = 0, leads: int = 0, prefix: str = "",
               buckets: Buckets | None = None) -> DataFrame:
    """Add the values of ``cols`` from the rows 1..lags before and 1..leads
    after each row of its key, in ``order``, as ``{prefix}prev{k}_{col}`` and
    ``{prefix}next{k}_{col}``. Rows near a bucket edge take them from the
    neighbouring buckets' edge rows. ``buckets`` as in :func:`running`."""
    b = buckets or plan_buckets(df, order[0])
    if b is ONE_RANGE:
        w = Window.partitionBy(*keys).orderBy(*order)
        for name, shift, count in (("prev", F.lag, lags), ("next", F.lead, leads)):
            for k in range(1, count + 1):
                df = df.withColumns({f"{prefix}{name}{k}_{c}": shift(c, k).over(w) for c in cols})
        return df
    x = b.assign(df, order[0]).withColumn(JOIN_KEY, range_key(keys))
    w = Window.partitionBy(JOIN_KEY).orderBy(*order)
    v = F.struct(*[F.col(c) for c in cols])
    x = x.withColumn("_v", v)
    for k in range(1, lags + 1):
        x = x.withColumn(f"_p{k}", F.lag("_v", k).over(w))
    for k in range(1, leads + 1):
        x = x.withColumn(f"_n{k}", F.lead("_v", k).over(w))

    if b.count > 1:
        kk = max(lags, leads, 1)
        x = (x.withColumn("_pos", F.row_number().over(w))
             .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(JOIN_KEY))))
        edge = x.where((F.col("_pos") <= kk) | (F.col("_pos") > F.col("_size") - kk))
        summary = edge.groupBy(*keys, BUCKET).agg(
            F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col("_v")))).alias("_e"),
            F.first("_size").alias("_sz"))
        # The first kk and last kk values of each bucket, in order.
        summary = summary.select(
            *keys, BUCKET,
            F.transform(F.filter("_e", lambda e: e["_pos"] <= kk), lambda e: e["_v"]).alias("_head"),
            F.transform(F.filter("_e", lambda e: e["_pos"] > F.col("_sz") - kk),
                        lambda e: e["_v"]).alias("_tail"))
        ws = Window.partitionBy(*keys).orderBy(BUCKET)
        summary = summary.select(
            *keys, BUCKET,
            F.flatten(F.collect_list("_tail").over(ws.rowsBetween(-kk, -1))).alias("_before"),
            F.flatten(F.collect_list("_head").over(ws.rowsBetween(1, kk))).alias("_after"))
        x = _attach(x, summary, [*keys, BUCKET])
        for k in range(1, lags + 1):
            # (k - pos + 1)-th value from the end of the earlier buckets' tail.
            idx = F.size("_before") - F.lit(k) + F.col("_pos")
            x = x.withColumn(f"_p{k}", F.when(
                F.col("_pos") > k, F.col(f"_p{k}")).otherwise(
                F.when(idx >= 1, F.try_element_at("_before", idx.cast("int")))))
        for k in range(1, leads + 1):
            idx = F.col("_pos") + F.lit(k) - F.col("_size")
            x = x.withColumn(f"_n{k}", F.when(
                idx <= 0, F.col(f"_n{k}")).otherwise(
                F.try_element_at("_after", idx.cast("int"))))
        x = x.drop("_pos", "_size", "_before", "_after")

    for k in range(1, lags + 1):
        for c in cols:
            x = x.withColumn(f"{prefix}prev{k}_{c}", F.col(f"_p{k}")[c])
    for k in range(1, leads + 1):
        for c in cols:
            x = x.withColumn(f"{prefix}next{k}_{c}", F.col(f"_n{k}")[c])
    return x.drop("_v", BUCKET, JOIN_KEY, *[f"_p{k}" for k in range(1, lags + 1)],
                  *[f"_n{k}" for k in range(1, leads + 1)])


def over_span(df: DataFrame, keys: list[str], order: str, span: int, aggs: dict[str, Column],
              buckets: Buckets | None = None) -> DataFrame:
    """Add aggregates over each row's key from ``order - span`` up to ``order``, equal values
    included. A row is copied only into the further ranges that its span reaches, so wherever
    rows are dense, ranges stay small. ``buckets`` as in :func:`running`."""
    b = buckets or plan_buckets(df, order)
    reach = "_reach"
    x = b.assign(b.assign(df, order).withColumn(reach, F.col(order) + F.lit(span)), reach, "_to")
    last = F.greatest(F.least(F.col("_to"), F.lit(b.count - 1)), F.col(BUCKET))
    x = (x.withColumn("_own", F.col(BUCKET)).withColumn(BUCKET, F.explode(F.sequence(F.col(BUCKET), last)))
         .withColumn(JOIN_KEY, range_key(keys)))
    w = Window.partitionBy(JOIN_KEY).orderBy(order).rangeBetween(-span, 0)
    for name, agg in aggs.items():
        x = x.withColumn(name, agg.over(w))
    return x.where(F.col(BUCKET) == F.col("_own")).drop(BUCKET, JOIN_KEY, "_own", "_to", reach)


def prefix_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Highest ``value`` among all rows with a smaller ``order`` (null when
    there is none): the watermark basis of an input read in arrival order."""
    return running(df, [], [order], {out: ("max", F.col(value))}, exclusive=True)


def row_index(df: DataFrame, keys: list[str], order: list[str], out: str = "k",
              buckets: Buckets | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return running(df, keys, order, {out: ("count", F.lit(1))}, buckets=buckets)
