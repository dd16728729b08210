"""Time, session and count windows over epoch-integer event times.

Windows are computed with integer arithmetic on the epoch column (seconds
or milliseconds, whatever the feed uses), so bounds come back in the same
unit and no timestamp conversion sits in the hot path. Sliding windows
expand each row into the windows that contain it and aggregate once: the
expansion happens before the partial aggregate, so only one shuffle by
(keys, window) is needed and hot keys are absorbed by map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import covers, dsum, tumble_start, window_starts
from . import scan


def assign_windows(df: DataFrame, ts: str, size: int, slide: int | None = None,
                   offset: int = 0) -> DataFrame:
    """Add ``window_start``/``window_end``: one row per window holding ``ts``.

    Tumbling when ``slide`` is None or equal to ``size``; sliding otherwise
    (a row lies in ceil(size/slide) windows, or fewer when size is not a
    multiple of slide, or none when it falls in a gap of a sampled window).
    """
    if slide is None or slide == size:
        out = df.withColumn("window_start", tumble_start(ts, size, offset))
    else:
        out = df.withColumn("window_start", F.explode(window_starts(ts, size, slide, offset)))
        keep = covers("window_start", ts, size, slide)
        if keep is not None:
            out = out.where(keep)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size))


def window_aggregate(df: DataFrame, keys: list[str], ts: str, size: int,
                     aggs: list[Column], slide: int | None = None,
                     offset: int = 0) -> DataFrame:
    """Aggregate per key and time window; returns keys, window_start,
    window_end and the aggregates."""
    w = assign_windows(df, ts, size, slide, offset).drop("window_end")
    g = w.groupBy(*keys, "window_start").agg(*aggs)
    return g.withColumn("window_end", F.col("window_start") + F.lit(size))


def count_sum(value: str) -> list[Column]:
    """Row count and exact sum of the non-null values (null when none)."""
    return [F.count(F.lit(1)).alias("cnt"), dsum(value).cast("double").alias(f"sum_{value}")]


def sessions(df: DataFrame, keys: list[str], ts: str, gap: int, aggs: list[Column],
             tiebreak: str | None = None) -> DataFrame:
    """Gap sessions per key: ordered by ``ts`` (then ``tiebreak``), a new
    session starts when ``ts`` exceeds the previous row's by more than
    ``gap``. Returns keys, window_start (first ts), window_end (last ts + gap)
    and the aggregates.

    The previous row's time and the session start are both running maxima
    (:func:`scan.running`), so a busy key is still split over many tasks."""
    order = [ts] + ([tiebreak] if tiebreak else [])
    b = scan.plan_buckets(df, ts)
    # In ts order the previous row's ts is the running maximum of the rows
    # before it, a plain associative scan.
    x = scan.running(df, keys, order, {"_prev": ("max", F.col(ts))}, exclusive=True, buckets=b)
    prev = F.col("_prev")
    x = x.withColumn("_new", prev.isNull() | (F.col(ts) - prev > F.lit(gap)))
    x = scan.running(x, keys, order, {"_sess": ("max", F.when(F.col("_new"), F.col(ts)))},
                     buckets=b)
    out = x.groupBy(*keys, "_sess").agg(F.max(ts).alias("_last"), *aggs)
    return out.select(*keys, F.col("_sess").alias("window_start"),
                      (F.col("_last") + F.lit(gap)).alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_sess", "_last")])


def count_blocks(df: DataFrame, keys: list[str], order: list[str], n: int,
                 aggs: list[Column]) -> DataFrame:
    """Tumbling count window: each consecutive block of ``n`` rows of a key
    (in ``order``); an incomplete last block is not emitted. Returns keys,
    block (0-based), first/last value of ``order[0]``, and the aggregates."""
    x = scan.row_index(df, keys, order, "_k")
    x = x.withColumn("block", F.floor((F.col("_k") - 1) / n).cast("long"))
    g = x.groupBy(*keys, "block").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order[0]).alias(f"first_{order[0]}"),
        F.max(order[0]).alias(f"last_{order[0]}"), *aggs)
    return g.where(F.col("_n") == n).drop("_n")


def count_slide(df: DataFrame, keys: list[str], order: list[str], n: int, step: int,
                value: str) -> DataFrame:
    """Sliding count window: at every ``step``-th row k of a key, aggregate
    rows max(1, k-n+1)..k. Each row is expanded into the ``n`` output
    positions it contributes to, so every group has at most ``n`` rows and a
    busy key needs no single-task sort."""
    x = scan.row_index(df, keys, order, "_k")
    x = x.withColumn("_at", F.explode(F.sequence(F.col("_k"), F.col("_k") + F.lit(n - 1))))
    x = x.where(F.pmod(F.col("_at"), F.lit(step)) == 0)
    g = x.groupBy(*keys, "_at").agg(
        F.max(F.when(F.col("_k") == F.col("_at"), F.col(order[0]))).alias(order[0]),
        F.count(F.lit(1)).cast("int").alias("rows"),
        dsum(value).cast("double").alias(f"sum_{value}"))
    # Output positions past a key's last row have no row at offset 0.
    return g.where(F.col(order[0]).isNotNull()).drop("_at")


def triggered(df: DataFrame, keys: list[str], order: str, fire_when: Column,
              value: str) -> DataFrame:
    """Global window per key that fires and purges on each row satisfying
    ``fire_when``: a group is the firing row plus the rows since the previous
    firing. Rows after the last firing are never emitted."""
    x = df.withColumn("_fire", F.coalesce(fire_when, F.lit(False)))
    x = scan.running(x, keys, [order], {"_g": ("count", F.when(F.col("_fire"), F.lit(1)))},
                     exclusive=True)
    g = x.groupBy(*keys, "_g").agg(
        F.max(F.when(F.col("_fire"), F.col(order))).alias(f"fire_{order}"),
        F.count(F.lit(1)).alias("cnt"),
        dsum(value).cast("double").alias(f"sum_{value}"))
    return g.where(F.col(f"fire_{order}").isNotNull()).drop("_g")


def min_by_window(df: DataFrame, keys: list[str], ts: str, size: int, by: str,
                  tiebreak: str, cols: list[str]) -> DataFrame:
    """Per key and tumbling window, the whole row with the lowest ``by``
    (ties to the smallest ``tiebreak``). Rows with null ``by`` are skipped."""
    x = assign_windows(df.where(F.col(by).isNotNull()), ts, size)
    g = x.groupBy(*keys, "window_start", "window_end").agg(
        F.min(F.struct(F.col(by).alias("_b"), F.col(tiebreak).alias("_t"),
                       *[F.col(c) for c in cols])).alias("_m"))
    return g.select(*keys, "window_start", "window_end", *[F.col("_m")[c].alias(c) for c in cols])


def window_values(df: DataFrame, keys: list[str], ts: str, size: int, order: str,
                  value: str) -> DataFrame:
    """Per key and tumbling window, the full list of ``value`` in ``order``
    (nulls kept as null elements), with the row count. Windows are bounded in
    time, so each list is bounded by what one key emits in one window."""
    x = assign_windows(df, ts, size)
    g = x.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"),
                                             F.col(value).alias("_v")))).alias("_l"))
    return g.select(*keys, "window_start", "window_end", "cnt",
                    F.transform("_l", lambda e: e["_v"]).alias(f"{value}s"))


def window_apply(df: DataFrame, keys: list[str], ts: str, size: int, fn, schema,
                 slide: int | None = None) -> DataFrame:
    """Apply ``fn(pandas DataFrame) -> pandas DataFrame`` to all rows of each
    (key, window). A window is bounded in time, so a group holds what one
    key sends in one window; prefer built-in aggregates where they express
    the computation."""
    return assign_windows(df, ts, size, slide).groupBy(*keys, "window_start", "window_end") \
        .applyInPandas(fn, schema)


__all__ = ["assign_windows", "window_aggregate", "count_sum", "sessions", "count_blocks",
           "count_slide", "triggered", "min_by_window", "window_values", "window_apply"]
