"""Watermarks, allowed lateness and late rows, computed in batch.

For a row, ``M`` is the highest event time among rows that arrived earlier
(smaller arrival position) over the whole input. With delay ``d`` and a
window ending at ``e``, the row is *on time* if ``M - d < e``, *accepted
late* if ``e <= M - d < e + L`` (L the allowed lateness) and *dropped*
otherwise. ``M`` is a keyless prefix maximum, computed by
:func:`scan.prefix_max_before` in bucket ranges of the arrival order so that
it never runs as one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import covers, dsum, window_starts
from ..session import stage
from . import scan

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def with_high_mark(df: DataFrame, order: str, ts: str, out: str = "_M") -> DataFrame:
    """Add ``out``: the highest ``ts`` among rows with smaller ``order``."""
    return scan.prefix_max_before(df, order, ts, out)


def watermark_audit(df: DataFrame, order: str, ts: str, delay: int) -> DataFrame:
    """The watermark each row met (``M - delay - 1``; null for the first row),
    whether the row was behind it, and by how much."""
    x = with_high_mark(df, order, ts)
    wm = F.col("_M") - F.lit(delay + 1)
    behind = F.coalesce(F.col(ts) <= wm, F.lit(False))
    return (x.withColumn("watermark", wm)
            .withColumn("behind", behind)
            .withColumn("lag_ms", F.when(behind, wm - F.col(ts)).otherwise(F.lit(0)).cast("long"))
            .drop("_M"))


def classify(df_marked: DataFrame, ts: str, size: int, slide: int, delay: int,
             lateness: int, mark: str = "_M") -> DataFrame:
    """Expand rows (carrying ``mark``) into their sliding windows and label
    each (row, window) on_time, late or dropped."""
    x = df_marked.withColumn("window_start", F.explode(window_starts(ts, size, slide)))
    keep = covers("window_start", ts, size, slide)
    if keep is not None:
        x = x.where(keep)
    x = x.withColumn("window_end", F.col("window_start") + F.lit(size))
    wm = F.col(mark) - F.lit(delay)
    e = F.col("window_end")
    status = (F.when(F.col(mark).isNull() | (wm < e), F.lit(ON_TIME))
              .when(wm < e + F.lit(lateness), F.lit(LATE))
              .otherwise(F.lit(DROPPED)))
    return x.withColumn("status", status)


def split_on_time_and_late(classified: DataFrame, group: list[str], order: str,
                           aggs: list[Column], name: str) -> tuple[DataFrame, DataFrame]:
    """One pass over the classified rows: on-time rows aggregated per
    ``group``, accepted-late rows kept one by one (with ``order``), dropped
    rows left out. The result is staged once (see :func:`session.stage`) so
    both parts are read from it rather than recomputed."""
    late_id = F.when(F.col("status") == LATE,
                     F.struct(F.col(order).alias("o"), F.monotonically_increasing_id().alias("u")))
    parts = (classified.where(F.col("status") != DROPPED)
             .groupBy(*group, late_id.alias("_late"))
             .agg(*aggs))
    parts = stage(parts, name)
    on = parts.where(F.col("_late").isNull()).drop("_late")
    late = parts.where(F.col("_late").isNotNull()).withColumn(order, F.col("_late.o"))
    return on, late


def revisions(classified: DataFrame, keys: list[str], order: str,
              aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Emit each window on time (revision 0, only when it has on-time rows),
    then once more per accepted-late row in arrival order (revision 1, 2, ...),
    each covering the on-time rows plus the late rows up to it.

    ``aggs`` maps output names to (op, expr) with op count or sum."""
    wk = [*keys, "window_start", "window_end"]
    base_aggs = [(F.count(e) if op == "count" else dsum(e)).alias(name)
                 for name, (op, e) in aggs.items()]
    on, late = split_on_time_and_late(classified, wk, order, base_aggs, "revisions")
    on = on.withColumn("revision", F.lit(0))

    w = Window.partitionBy(*wk).orderBy("_late")
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = late.withColumn("revision", F.row_number().over(w))
    for name in aggs:
        late = late.withColumn(f"_l_{name}", F.sum(name).over(wr))
    late = late.select(*wk, "revision", *[f"_l_{n}" for n in aggs])
    base = on.select(*wk, *[F.col(n).alias(f"_b_{n}") for n in aggs])
    lj = late.join(base, wk, "left")
    cols = []
    for name, (op, _) in aggs.items():
        b, l_ = F.col(f"_b_{name}"), F.col(f"_l_{name}")
        if op == "count":
            cols.append((F.coalesce(b, F.lit(0)) + l_).alias(name))
        else:
            cols.append(F.when(b.isNull(), l_).when(l_.isNull(), b).otherwise(b + l_).alias(name))
    late_rev = lj.select(*wk, "revision", *cols)
    return on.select(*wk, "revision", *aggs.keys()).unionByName(late_rev)


def late_rows(df_marked: DataFrame, ts: str, size: int, slide: int, delay: int,
              lateness: int, mark: str = "_M") -> DataFrame:
    """Rows too late for every window they belong to, i.e. dropped for their
    latest-ending window. Rows dropped for only some windows are kept."""
    last_end = F.col(ts) - F.pmod(F.col(ts), F.lit(slide)) + F.lit(size)
    wm = F.col(mark) - F.lit(delay)
    return df_marked.where(F.col(mark).isNotNull() & (wm >= last_end + F.lit(lateness)))
