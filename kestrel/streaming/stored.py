"""Window sums that are stored batch by batch and stay correct however late a row comes.

Every micro-batch adds its own sums per key and window to a table; a window's value is the
total of its parts. So no window is kept in memory, a late row corrects windows that were
released long ago, and neither batch sizes nor restarts change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import lateness
from .steps import OPEN, run_steps


def _start(ts: str, size: int) -> Column:
    return F.col(ts) - F.pmod(F.col(ts), F.lit(size))


def _types(df: DataFrame, keys: list[str]) -> str:
    return "".join(f"`{k}` {df.schema[k].dataType.simpleString()}, " for k in keys)


def window_sums(stream: DataFrame, path: str, checkpoint: str, keys: list[str], ts: str, value: str, size: int,
                delay: int | None = None) -> DataFrame:
    """Add what is new in ``stream`` to the windows stored at ``path`` and return them: keys,
    window_start, window_end, cnt (rows) and total (of ``value``, null without any).

    With ``delay``, only windows that the watermark (highest ``ts`` so far minus delay) has
    passed are returned; those still open follow in a later run.
    """
    def step(batch: DataFrame, before: DataFrame, results) -> DataFrame:
        return batch.groupBy(*keys, _start(ts, size).alias("window_start")).agg(
            F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("double")).alias("total"),
            F.max(F.col(ts).cast("long")).alias("last")).withColumn("kind", F.lit("sum"))
    parts, _ = run_steps(stream, path, _types(stream, keys) + "window_start long, cnt long, total double, last long", step,
                         [*keys, "window_start"], checkpoint)
    out = (parts.groupBy(*keys, "window_start").agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total"))
           # Null for the last window before the end of the 64-bit range.
           .withColumn("window_end", F.try_add("window_start", F.lit(size).cast("long"))))
    if delay is not None:
        out = out.where(F.col("window_end") <= parts.agg(F.max("last") - F.lit(delay)).scalar())
    return out.select(*keys, "window_start", "window_end", "cnt", "total")


def sums_and_late_rows(stream: DataFrame, path: str, checkpoint: str, keys: list[str], order: str, ts: str,
                       value: str, size: int, delay: int, allowed: int) -> tuple[DataFrame, DataFrame]:
    """Window sums of the rows that come in time, and the late rows as an output of their own.

    A row is late if the watermark (highest ``ts`` among rows that arrived before, minus
    ``delay``) had passed its window's end by ``allowed`` or more. The stream has to bring rows
    in arrival order, batch by batch; ``order`` tells it within a batch. The highest time so far
    is handed on with each batch, so a restart goes on from it.

    Returns (windows: keys, window_start, cnt, total; late rows: keys, ts, value, order).
    """
    start, columns = _start(ts, size), [*keys, ts, value, order]

    def step(batch: DataFrame, before: DataFrame, results) -> DataFrame:
        # One open row keeps the highest time.
        old = before.agg(F.max("mark")).first()[0]
        rows = lateness.with_high_mark(batch.select(*columns), order, ts, "_mark")
        mark = F.greatest("_mark", F.lit(old).cast("long"))
        is_late = F.coalesce(mark - F.lit(delay) >= start + F.lit(size + allowed), F.lit(False))
        sums = rows.where(~is_late).groupBy(*keys, start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("double")).alias("total")).withColumn("kind", F.lit("sum"))
        high = batch.agg(F.greatest(F.max(F.col(ts).cast("long")), F.lit(old).cast("long")).alias("mark")).withColumn("kind", F.lit(OPEN))
        return (sums.unionByName(rows.where(is_late).select(*columns, F.lit("late").alias("kind")), allowMissingColumns=True)
                .unionByName(high, allowMissingColumns=True))
    schema = _types(stream, columns) + "window_start long, cnt long, total double, mark long"
    rows, _ = run_steps(stream, path, schema, step, [*keys, "window_start", order], checkpoint)
    windows = (rows.where("kind = 'sum'").groupBy(*keys, "window_start")
               .agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total")))
    return windows, rows.where("kind = 'late'").select(*columns)


def merge_late_rows(windows: DataFrame, late: DataFrame, keys: list[str], ts: str, value: str, size: int) -> DataFrame:
    """Repair stored windows (keys, window_start, cnt, total) with late rows. Returns keys,
    window_start, window_end, stream_cnt and stream_total as stored, late_cnt, and cnt and total
    with the late rows; a window that only late rows belong to is new."""
    none = F.lit(0).cast("long")
    stored = windows.select(*keys, "window_start", F.col("cnt").alias("stream_cnt"), F.col("total").alias("stream_total"),
                            none.alias("late_cnt"), "total")
    added = late.groupBy(*keys, _start(ts, size).alias("window_start")).agg(
        none.alias("stream_cnt"), F.lit(None).cast("double").alias("stream_total"),
        F.count(F.lit(1)).alias("late_cnt"), F.sum(F.col(value).cast("double")).alias("total"))
    sums = stored.unionByName(added).groupBy(*keys, "window_start").agg(
        *[F.sum(c).alias(c) for c in ("stream_cnt", "stream_total", "late_cnt", "total")])
    return sums.select(*keys, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), "stream_cnt",
                       "stream_total", "late_cnt", (F.col("stream_cnt") + F.col("late_cnt")).alias("cnt"), "total")
