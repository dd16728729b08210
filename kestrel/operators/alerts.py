"""Keyed alerts and timers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stage
from . import chain, scan
from .fold import keyed_fold


def jump_alerts(df: DataFrame, keys: list[str], order: str, value: str, threshold: float,
                inclusive: bool = True) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous non-null value by
    at least ``threshold`` (or more than, when not ``inclusive``). Adds
    ``prev_<value>``. Null values are skipped; a key's first row never alerts."""
    x = scan.neighbours(df.where(F.col(value).isNotNull()), keys, [order], [value], lags=1)
    prev = F.col(f"prev1_{value}")
    diff = F.abs(F.col(value) - prev)
    hit = diff >= threshold if inclusive else diff > threshold
    return x.where(prev.isNotNull() & hit).withColumnRenamed(f"prev1_{value}", f"prev_{value}")


def rise_alerts(df: DataFrame, keys: list[str], order: str, clock: str, value: str,
                after: int) -> DataFrame:
    """A rise (or a key's first row) sets a timer at ``clock + after`` when
    none is pending; a fall cancels it; an equal value does nothing. A timer
    fires before the first row whose clock reaches it; timers pending at the
    end of input fire too. Rows with null ``value`` are ignored.

    Returns one row per alert: keys, ``fire_ms`` and ``start_<order>``.
    Ordinary keys fold the timer state while streaming through partitions
    sorted by (key, order) (:mod:`fold`). Hot keys with a clock that never
    decreases along ``order`` are solved in parallel: falls cut a key into
    segments; within a segment the timers form a greedy chain over the rises
    (:mod:`chain`), and every timer fires except a segment's last one when
    the fall ending the segment comes before its time."""
    from .dedup import split_hot
    slim = df.where(F.col(value).isNotNull()).select(*keys, order, clock, value)
    hot = split_hot(slim, keys, order, clock)
    if hot is None:
        return _fold_rise(slim, keys, order, clock, value, after)
    hot_rows, cold_rows = hot
    return _fold_rise(cold_rows, keys, order, clock, value, after).unionByName(
        _chain_rise(hot_rows, keys, order, clock, value, after))


def _chain_rise(rows: DataFrame, keys: list[str], order: str, clock: str, value: str,
                after: int) -> DataFrame:
    x = scan.neighbours(rows, keys, [order], [value], lags=1, prefix="_r_")
    prev = F.col(f"_r_prev1_{value}")
    x = (x.withColumn("_rise", prev.isNull() | (F.col(value) > prev))
         .withColumn("_fall", F.coalesce(F.col(value) < prev, F.lit(False))))
    x = scan.running(x, keys, [order], {"_seg": ("count", F.when(F.col("_fall"), F.lit(1)))},
                     exclusive=True)
    x = stage(x.select(*keys, order, clock, "_rise", "_fall", "_seg"), "rise-segments")
    seg = [*keys, "_seg"]
    timers = chain.greedy_chain(x.where("_rise"), seg, clock, order, after)
    # A segment's end: the clock of the fall that closes it (none for the last).
    ends = (x.where("_fall").select(*keys, (F.col("_seg")).alias("_seg"),
                                    F.col(clock).alias("_end")))
    last = timers.groupBy(*seg).agg(F.max(order).alias("_last"))
    t = (timers.join(last, seg).join(ends, seg, "left")
         .withColumn("fire_ms", F.col(clock) + F.lit(after)))
    fires = ((F.col(order) != F.col("_last")) | F.col("_end").isNull()
             | (F.col("_end") >= F.col("fire_ms")))
    return t.where(fires).select(*keys, "fire_ms", F.col(order).alias(f"start_{order}"))


def _fold_rise(slim: DataFrame, keys: list[str], order: str, clock: str, value: str,
               after: int) -> DataFrame:
    key_fields = [slim.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("fire_ms", T.LongType()),
                                        T.StructField(f"start_{order}", T.LongType())])

    def step(key, rows):
        kv = dict(zip(keys, key))
        prev, timer = None, None
        for r in rows:
            c, v = r[clock], r[value]
            if timer is not None and c >= timer[0]:
                yield {**kv, "fire_ms": timer[0], f"start_{order}": timer[1]}
                timer = None
            if prev is None or v > prev:
                if timer is None:
                    timer = (c + after, r[order])
            elif v < prev:
                timer = None
            prev = v
        if timer is not None:
            yield {**kv, "fire_ms": timer[0], f"start_{order}": timer[1]}

    return keyed_fold(slim, keys, [order], step, schema)


def event_time_timers(df: DataFrame, keys: list[str], order: str, ts: str, delay: int,
                      after: int) -> DataFrame:
    """Each row (but the first overall) registers a timer for its key at the
    current watermark (``M - delay - 1``) plus ``after``; timers with equal
    key and time are one. All fire at the end of input."""
    x = scan.prefix_max_before(df.select(*keys, order, ts), order, ts, "_M")
    return (x.where(F.col("_M").isNotNull())
            .select(*keys, (F.col("_M") - F.lit(delay + 1) + F.lit(after)).alias("fire_ts"))
            .distinct())


def processing_time_timers(df: DataFrame, keys: list[str], clock: str, after: int) -> DataFrame:
    """Each row registers a timer at its read time plus ``after``; duplicates
    (same key and time) are one."""
    return df.select(*keys, (F.col(clock) + F.lit(after)).alias("fire_ms")).distinct()
