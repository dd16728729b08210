"""Streaming forms of the windowed jobs: event-time windows with a
watermark, emitted once per window when the watermark passes its end
(append mode), and the per-window top-N ranking applied to each batch of
closed windows.

Epoch-integer event times are turned into a timestamp attribute for
``withWatermark``/``window``; window bounds come back as epoch integers in
the input's unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import dsum

UNITS = {"s": (F.timestamp_seconds, F.unix_seconds, 1),
         "ms": (F.timestamp_millis, F.unix_millis, 1000)}


def _interval(amount: int, unit: str) -> str:
    ms = amount * (1 if unit == "ms" else 1000)
    return f"{ms} milliseconds"


def with_event_time(stream: DataFrame, ts: str, unit: str, delay: int,
                    out: str = "event_time") -> DataFrame:
    """Add a timestamp event-time attribute from an epoch column and declare
    the watermark (``delay`` in the same unit)."""
    to_ts = UNITS[unit][0]
    return stream.withColumn(out, to_ts(ts)).withWatermark(out, _interval(delay, unit))


def window_aggregate_stream(stream: DataFrame, keys: list[str], ts: str, unit: str,
                            size: int, slide: int | None, delay: int,
                            aggs: list[Column]) -> DataFrame:
    """Per key and event-time window, emitted once when the watermark passes
    the window end (rows later than that are dropped, as watermarks do)."""
    x = with_event_time(stream, ts, unit, delay)
    win = (F.window("event_time", _interval(size, unit), _interval(slide, unit))
           if slide and slide != size else F.window("event_time", _interval(size, unit)))
    to_epoch = UNITS[unit][1]
    g = x.groupBy(*keys, win.alias("w")).agg(*aggs)
    return g.select(*keys, to_epoch(F.col("w.start")).alias("window_start"),
                    to_epoch(F.col("w.end")).alias("window_end"),
                    *[c for c in g.columns if c not in (*keys, "w")])


def session_aggregate_stream(stream: DataFrame, keys: list[str], ts: str, unit: str,
                             gap: int, delay: int, aggs: list[Column]) -> DataFrame:
    """Gap sessions per key, emitted when the watermark closes them. Spark's
    session end is the last event plus the gap, as in the batch form."""
    x = with_event_time(stream, ts, unit, delay)
    to_epoch = UNITS[unit][1]
    g = x.groupBy(*keys, F.session_window("event_time", _interval(gap, unit)).alias("w")).agg(*aggs)
    return g.select(*keys, to_epoch(F.col("w.start")).alias("window_start"),
                    to_epoch(F.col("w.end")).alias("window_end"),
                    *[c for c in g.columns if c not in (*keys, "w")])


def count_and_sum(value: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("cnt"), dsum(value).cast("double").alias(f"sum_{value}")]


def rank_closed_windows(counts: DataFrame, item: str, n: int, sink) -> callable:
    """A ``foreachBatch`` function: each micro-batch holds windows that just
    closed (append mode), so ranking them per window is final; ``sink`` is
    called with (ranked batch, batch id) and must be idempotent per batch id."""
    from pyspark.sql import Window

    def run(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("window_start").orderBy(F.col("cnt").desc(), F.col(item))
        ranked = (batch.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= n)
                  .select("window_start", "window_end", item, "cnt", F.col("rk").cast("int")))
        sink(ranked, batch_id)

    return run


def allowed_lateness_stream(stream: DataFrame, keys: list[str], ts: str, unit: str, size: int,
                            slide: int | None, delay: int, lateness: int,
                            aggs: list[Column]) -> DataFrame:
    """Windows that accept late rows for ``lateness`` after the watermark
    (``delay``) passes their end: the watermark is declared as delay +
    lateness and the query runs in update mode, so every micro-batch emits
    the corrected result of each window it changed, and rows later than that
    are dropped. Use with ``outputMode("update")`` and a keyed sink (the last
    emitted value per window is final)."""
    return window_aggregate_stream(stream, keys, ts, unit, size, slide, delay + lateness, aggs)
