"""Jobs over the water-level sensor feed (``water_levels``: id, ts in ms,
vc the level, seq the arrival position, proc_ms the read time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import dsum, sum_present
from ..operators import alerts, dedup, lateness, scan, topn, windows
from ..operators.windows import assign_windows, count_sum, window_aggregate
from ..session import stage, work_path
from ..sources import read_feed

CNT_SUM = ["cnt", "sum_vc"]


def _water(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "water_levels")


def _keyed_windows(df: DataFrame, clock: str, size: int, slide: int | None = None) -> DataFrame:
    return window_aggregate(df, ["id"], clock, size, count_sum("vc"), slide).select(
        "id", "window_start", "window_end", *CNT_SUM)


# ---- time windows -------------------------------------------------------

def water_tumble_sum(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, rows and summed level in 5 s event-time tumbling windows."""
    return _keyed_windows(_water(spark, base), "ts", 5000)


def water_slide_count(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, rows and summed level in 6 s windows sliding every 2 s."""
    return _keyed_windows(_water(spark, base), "ts", 6000, 2000)


def water_sampled_window(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 5 s windows taken every 2 minutes; rows between windows
    are ignored (they belong to no window)."""
    return _keyed_windows(_water(spark, base), "ts", 5000, 120_000)


def water_tumble_processing(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 5 s tumbling windows on the read clock (proc_ms)."""
    return _keyed_windows(_water(spark, base), "proc_ms", 5000)


def water_slide_processing(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 5 s windows sliding every 2 s on the read clock."""
    return _keyed_windows(_water(spark, base), "proc_ms", 5000, 2000)


def water_window_all(spark: SparkSession, base: str) -> DataFrame:
    """Whole-feed rows and summed level per 5 s event-time window, no key:
    still parallel, as the partial aggregate runs in every task."""
    return window_aggregate(_water(spark, base), [], "ts", 5000, count_sum("vc")).select(
        "window_start", "window_end", *CNT_SUM)


def water_window_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Incrementally aggregated 5 s windows: average and maximum level, rows."""
    w = window_aggregate(_water(spark, base), ["id"], "ts", 5000, [
        (dsum("vc").cast("double") / F.count("vc")).alias("avg_vc"),
        F.max("vc").alias("max_vc"), F.count(F.lit(1)).alias("cnt")])
    return w.select("id", "window_start", "window_end", "avg_vc", "max_vc", "cnt")


def water_window_apply(spark: SparkSession, base: str) -> DataFrame:
    """A function over all rows of each per-sensor 5 s window: the list of
    levels in arrival order."""
    return windows.window_values(_water(spark, base), ["id"], "ts", 5000, "seq", "vc")


def water_window_min_by(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 5 s window, the row with the lowest level (ties: smallest seq)."""
    return windows.min_by_window(_water(spark, base), ["id"], "ts", 5000, "vc", "seq",
                                 ["seq", "ts", "vc"])


SQL_TUMBLE_MINUTE = """
SELECT id,
       window.start AS window_start_ts,
       window.end AS window_end_ts,
       count(*) AS cnt,
       sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM water_levels_et
GROUP BY id, window(rt, '1 minute')
"""


def water_tumble_sql_minute(spark: SparkSession, base: str) -> DataFrame:
    """SQL grouped tumbling window: the feed is declared as a view with an
    event-time attribute ``rt`` (a timestamp computed from ts), then grouped
    per sensor and minute with SQL's ``window``."""
    w = _water(spark, base).withColumn("rt", F.timestamp_millis("ts"))
    w.createOrReplaceTempView("water_levels_et")
    r = spark.sql(SQL_TUMBLE_MINUTE)
    spark.catalog.dropTempView("water_levels_et")
    return r.select("id", F.unix_millis("window_start_ts").alias("window_start"),
                    F.unix_millis("window_end_ts").alias("window_end"), "cnt", "sum_vc")


def water_session_sum(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, event-time sessions closed by a gap of more than 5 s."""
    return windows.sessions(_water(spark, base), ["id"], "ts", 5000, count_sum("vc"),
                            tiebreak="seq")


def water_session_processing(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, sessions on the read clock closed by a gap of more than 5 s."""
    return windows.sessions(_water(spark, base), ["id"], "proc_ms", 5000, count_sum("vc"),
                            tiebreak="seq")


# ---- count and global windows --------------------------------------------

def water_count_tumble(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, each consecutive block of 5 arrivals; incomplete tails are
    not emitted."""
    b = windows.count_blocks(_water(spark, base), ["id"], ["seq"], 5,
                             [dsum("vc").cast("double").alias("sum_vc")])
    return b.select("id", "block", "first_seq", "last_seq", "sum_vc")


def water_count_slide(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, at every 2nd arrival, rows and summed level of the last 5."""
    return windows.count_slide(_water(spark, base), ["id"], ["seq"], 5, 2, "vc").select(
        "id", "seq", "rows", "sum_vc")


def water_triggered_window(spark: SparkSession, base: str, fire_when=None) -> DataFrame:
    """Per sensor global window that fires and purges on each trigger row
    (default: every row)."""
    cond = F.lit(True) if fire_when is None else fire_when
    return windows.triggered(_water(spark, base), ["id"], "seq", cond, "vc").select(
        "id", "fire_seq", "cnt", "sum_vc")


# ---- OVER windows ---------------------------------------------------------

def _total(name_sum: str, name_cnt: str):
    return F.when(F.col(name_cnt) > 0, F.col(name_sum).cast("double"))


def water_over_rows_unbounded(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative level per sensor in event-time order (ties by seq):
    tied times get different totals."""
    x = scan.running(_water(spark, base), ["id"], ["ts", "seq"], {
        "_s": ("sum", F.col("vc").cast("double")), "_n": ("count", F.col("vc"))})
    return x.select("seq", "id", "ts", "vc", _total("_s", "_n").alias("total"))


def water_over_range_unbounded(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative level per sensor in event-time order; rows with equal times
    share one total."""
    x = scan.running(_water(spark, base), ["id"], ["ts"], {
        "_s": ("sum", F.col("vc").cast("double")), "_n": ("count", F.col("vc"))}, peers=True)
    return x.select("seq", "id", "ts", "vc", _total("_s", "_n").alias("total"))


def water_over_rows_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, level summed over the row and up to 3 rows before it in
    event-time order."""
    x = scan.neighbours(_water(spark, base), ["id"], ["ts", "seq"], ["vc"], lags=3)
    return x.select("seq", "id", "ts", "vc", sum_present("vc", *[f"prev{k}_vc" for k in (1, 2, 3)]).alias("total"))


def water_over_range_bounded(spark: SparkSession, base: str, span: int = 5000) -> DataFrame:
    """Per sensor, level summed over the rows with ts in [ts - 5 s, ts]."""
    x = scan.over_span(_water(spark, base), ["id"], "ts", span, {"total": dsum("vc")})
    return x.select("seq", "id", "ts", "vc", "total")


def water_over_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor over all rows read so far (read clock, then seq): latest
    event time and summed level."""
    x = scan.running(_water(spark, base), ["id"], ["proc_ms", "seq"], {
        "max_ts": ("max", F.col("ts")), "_s": ("sum", F.col("vc").cast("double")),
        "_n": ("count", F.col("vc"))})
    return x.select("seq", "id", "max_ts", _total("_s", "_n").alias("sum_vc"))


# ---- running aggregates, changelog -----------------------------------------

def water_running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative level per sensor after every reading, in arrival order."""
    x = scan.running(_water(spark, base), ["id"], ["seq"], {
        "_s": ("sum", F.col("vc").cast("double")), "_n": ("count", F.col("vc"))})
    return x.select("seq", "id", _total("_s", "_n").alias("total"))


def water_count_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor row count as a change stream: for the k-th row, withdraw
    count k-1 (when k > 1) and add count k."""
    x = scan.row_index(_water(spark, base).select("id", "seq"), ["id"], ["seq"], "k")
    ch = F.explode(F.array(
        F.struct(F.lit("-").alias("op"), (F.col("k") - 1).alias("cnt")),
        F.struct(F.lit("+").alias("op"), F.col("k").alias("cnt"))))
    return (x.select("id", "seq", ch.alias("c"))
            .where(F.col("c.cnt") > 0)
            .select("id", "seq", F.col("c.op").alias("op"), F.col("c.cnt").cast("long").alias("cnt")))


def water_counts_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Rows per sensor, as a grouped SQL aggregate over a view of the feed."""
    _water(spark, base).createOrReplaceTempView("water_levels_feed")
    counts = spark.sql("SELECT id, count(*) AS cnt FROM water_levels_feed GROUP BY id")
    spark.catalog.dropTempView("water_levels_feed")
    return counts


# ---- rankings ----------------------------------------------------------------

def water_lowest3_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the three rows with the lowest level (ties: smaller seq)."""
    w = _water(spark, base).where(F.col("vc").isNotNull())
    r = topn.top_n(w, ["id"], [F.col("vc"), F.col("seq")], 3)
    return r.select("id", F.col("rk").cast("int"), "seq", "ts", "vc")


def water_top3_values_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, its three highest distinct levels and how often each occurred."""
    c = (_water(spark, base).where(F.col("vc").isNotNull())
         .groupBy("id", "vc").agg(F.count(F.lit(1)).alias("cnt")))
    r = topn.top_n(c, ["id"], [F.col("vc").desc()], 3)
    return r.select("id", F.col("rk").cast("int"), "vc", "cnt")


def sensor_cumulative_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """At each 30 s / 10 s window, the three sensors with the most readings
    since the feed began: a sensor's count in a window is its running count
    (arrival order) at its latest-arrived row in that window."""
    x = scan.row_index(_water(spark, base).select("id", "ts", "seq"), ["id"], ["seq"], "_k")
    g = (assign_windows(x, "ts", 30_000, 10_000)
         .groupBy("window_start", "window_end", "id").agg(F.max("_k").alias("cnt")))
    r = topn.top_n(g, ["window_start"], [F.col("cnt").desc(), F.col("id")], 3)
    return r.select("window_start", "window_end", F.col("rk").cast("int"), "id", "cnt")


def sensor_peak_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """The three sensors with the highest row count in any single 30 s / 10 s window."""
    g = (assign_windows(_water(spark, base).select("id", "ts"), "ts", 30_000, 10_000)
         .groupBy("window_start", "id").agg(F.count(F.lit(1)).alias("c"))
         .groupBy("id").agg(F.max("c").alias("peak_cnt")))
    r = topn.global_top_n(g, [F.col("peak_cnt").desc(), F.col("id")], 3)
    return r.select(F.col("rk").cast("int"), "id", "peak_cnt")


def water_window_top_values(spark: SparkSession, base: str) -> DataFrame:
    """Per 30 s / 10 s window, the three highest levels; for each, the sensor
    of the window's latest-arrived row with that level and that sensor's
    running count of the level (arrival order) at that row."""
    w = _water(spark, base).where(F.col("vc").isNotNull()).select("id", "ts", "vc", "seq")
    x = scan.row_index(w, ["id", "vc"], ["seq"], "_k")
    g = (assign_windows(x, "ts", 30_000, 10_000)
         .groupBy("window_start", "window_end", "vc")
         .agg(F.max(F.struct(F.col("seq"), F.col("id"), F.col("_k"))).alias("_l")))
    r = topn.top_n(g, ["window_start"], [F.col("vc").desc()], 3)
    return r.select("window_start", "window_end", F.col("rk").cast("int"), "vc",
                    F.col("_l.id").alias("id"), F.col("_l._k").alias("cnt"))


# ---- dedup ----------------------------------------------------------------------

def water_first_per_value(spark: SparkSession, base: str) -> DataFrame:
    """The first-arrived whole row for each (sensor, level); null level is a value."""
    return dedup.first_per_key(_water(spark, base), ["id", "vc"], "seq",
                               ["seq", "ts", "proc_ms"]).select("id", "vc", "seq", "ts", "proc_ms")


def water_drop_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Remove re-delivered copies (equal id, ts and vc), keeping the first arrival."""
    return dedup.drop_copies(_water(spark, base), ["id", "ts", "vc"], "seq").select(
        "id", "ts", "vc", "seq", "proc_ms")


DAY_MS = 86_400_000


def water_dedup_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, pass the first reading, then suppress the sensor for one
    day of read-clock time after each passed reading."""
    return dedup.first_then_silence(_water(spark, base), ["id"], "seq", "proc_ms",
                                    DAY_MS).select("id", "ts", "vc", "seq", "proc_ms")


# ---- watermarks, lateness, timers -------------------------------------------------

WM_DELAY = 2000
LATENESS = 2000
SLIDE_SIZE, SLIDE_STEP = 30_000, 5000


def water_watermark_audit(spark: SparkSession, base: str) -> DataFrame:
    """The watermark (2 s delay) each row met, and whether it arrived behind it."""
    w = _water(spark, base).select("seq", "id", "ts")
    return lateness.watermark_audit(w, "seq", "ts", WM_DELAY).select(
        "seq", "id", "ts", "watermark", "behind", "lag_ms")


def _marked(spark: SparkSession, base: str) -> DataFrame:
    w = _water(spark, base).select("id", "ts", "vc", "seq")
    return lateness.with_high_mark(w, "seq", "ts")


def water_allowed_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor 30 s / 5 s sliding windows under a 2 s delay and 2 s
    allowed lateness: revision 0 on time, then one revision per accepted
    late row. Rows too late for all their windows go to
    :func:`water_late_rows`."""
    cls = lateness.classify(_marked(spark, base), "ts", SLIDE_SIZE, SLIDE_STEP, WM_DELAY,
                            LATENESS)
    r = lateness.revisions(cls, ["id"], "seq", {"cnt": ("count", F.lit(1)),
                                                "sum_vc": ("sum", F.col("vc"))})
    return r.select("id", "window_start", "window_end", F.col("revision").cast("int"),
                    F.col("cnt").cast("long"), F.col("sum_vc").cast("double"))


def water_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Late-row output: rows dropped for every window they belong to."""
    return lateness.late_rows(_marked(spark, base), "ts", SLIDE_SIZE, SLIDE_STEP, WM_DELAY,
                              LATENESS).select("seq", "id", "ts", "vc")


def water_repair_late_windows(spark: SparkSession, base: str) -> DataFrame:
    """Repair closed windows in batch: each window's last revision (its
    on-time rows plus every accepted-late row) merged with the rows it
    dropped (the late-row output plus rows dropped for some windows only).
    Equals the plain batch aggregate.

    One pass classifies every (row, window) and aggregates per window and
    status; that small table is written once and both the last revisions and
    the dropped parts are read from it."""
    cls = lateness.classify(_marked(spark, base), "ts", SLIDE_SIZE, SLIDE_STEP, WM_DELAY,
                            LATENESS)
    wk = ["id", "window_start", "window_end"]
    parts = stage(cls.groupBy(*wk, "status").agg(F.count(F.lit(1)).alias("cnt"),
                                                 dsum("vc").alias("sum_vc")), "repair-parts")
    last = (parts.where(F.col("status") != lateness.DROPPED).groupBy(*wk)
            .agg(F.sum("cnt").alias("cnt"), F.sum("sum_vc").alias("sum_vc")))
    dropped = parts.where(F.col("status") == lateness.DROPPED).select(*wk, "cnt", "sum_vc")
    merged = last.unionByName(dropped).groupBy(*wk).agg(
        F.sum("cnt").alias("cnt"), F.sum("sum_vc").cast("double").alias("sum_vc"))
    return merged.select(*wk, F.col("cnt").cast("long"), "sum_vc")


def water_event_timers(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, a timer at the current watermark (2 s delay) plus 5 s for
    every row; one firing per distinct (sensor, time)."""
    return alerts.event_time_timers(_water(spark, base), ["id"], "seq", "ts", WM_DELAY, 5000)


def water_processing_timers(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, a timer 5 s after each row is read; one firing per distinct time."""
    return alerts.processing_time_timers(_water(spark, base), ["id"], "proc_ms", 5000)


def water_rise_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert when a sensor's level has not fallen within 5 s (read clock) of a rise. The alerts
    are a side output: every reading goes on to the main output, the folder ``main`` of the run."""
    _water(spark, base).write.parquet(work_path(spark, "rise_alerts_batch", fresh=True) + "/main")
    return alerts.rise_alerts(_water(spark, base), ["id"], "seq", "proc_ms", "vc", 5000).select(
        "id", "fire_ms", "start_seq")


# ---- projections ----------------------------------------------------------------

def water_level_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Two computed rows per reading: level + 1 and level + 1000."""
    w = _water(spark, base)
    v = F.explode(F.array(
        F.struct(F.lit("plus_1").alias("variant"), (F.col("vc") + 1).alias("value")),
        F.struct(F.lit("plus_1000").alias("variant"), (F.col("vc") + 1000).alias("value"))))
    return w.select("seq", v.alias("v")).select("seq", "v.variant", "v.value")
