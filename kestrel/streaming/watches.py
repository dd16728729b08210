"""Continuous watches over the feeds: failed logins, payments without a receipt, the board of
hot items, and readings labelled by a switch.

A row's lateness depends on the highest event time among all rows that arrived before it, so
the streams have to bring rows in arrival order, batch by batch; within a batch ``seq`` tells it.
Batch sizes and restarts don't change a result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import dsum, sum_present, window_starts
from ..operators import joins, lateness, scan
from ..session import stage
from .steps import OPEN, run_steps

LOGINS = "user_id string, seq long, ts long, ip string, state string, next_seq long, next_ts long"


def watch_logins(logins: DataFrame, path: str, within: int = 2, delay: int = 2) -> DataFrame:
    """Failed logins of each account in event-time order: ``match`` if the next login fails less
    than ``within`` seconds later, ``timeout`` if none comes in that time. Logins more than
    ``delay`` seconds behind the highest time so far are ``late`` and judged no further.

    A login is judged once the watermark has passed the time in which its next could come."""
    def judge(rows: DataFrame, mark: int | None) -> DataFrame:
        x = scan.neighbours(rows, ["user_id", "late"], ["ts", "seq"], ["seq", "ts", "state"], leads=1)
        soon = F.coalesce(F.col("next1_ts") - F.col("ts") < within, F.lit(False))
        kind = F.when(F.col("late"), "late")
        if mark is not None:
            kind = kind.when(F.col("ts") + within > mark - delay, OPEN)
        fails = F.col("state") == "fail"
        kind = kind.when(fails & ~soon, "timeout").when(fails & (F.col("next1_state") == "fail"), "match")
        matched = F.col("kind") == "match"
        return x.withColumn("kind", kind).where("kind IS NOT NULL").select(
            "kind", "user_id", "seq", "ts", "ip", "state", F.when(matched, F.col("next1_seq")).alias("next_seq"),
            F.when(matched, F.col("next1_ts")).alias("next_ts"))

    def step(batch: DataFrame, before: DataFrame, results: Callable[[], DataFrame]) -> DataFrame:
        columns = ["user_id", "seq", "ts", "ip", "state"]
        # The row with the highest time is always open, so the marks of earlier batches are here.
        rows = batch.select(*columns, F.lit(True).alias("new")).unionByName(before.select(*columns, F.lit(False).alias("new")))
        late = F.coalesce(F.col("new") & (F.col("ts") < F.col("_M") - delay), F.lit(False))
        return judge(lateness.with_high_mark(rows, "seq", "ts").withColumn("late", late), rows.agg(F.max("ts")).first()[0])

    results, rest = run_steps(logins, path, LOGINS, step)
    rest = judge(rest.withColumn("late", F.lit(False)), None)
    return results.drop("batch").unionByName(rest).select("kind", "user_id", "seq", "ts", "ip", "next_seq", "next_ts")


PAYMENTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in joins.PAIR_SCHEMA)


def audit_payments(payments: DataFrame, receipts: DataFrame, path: str, delay: int = 2, expire_after: int = 10
                   ) -> DataFrame:
    """Payments paired with their receipts as both arrive (``kind`` 'pair'), and each that stays
    'alone', as soon as the slower input's watermark has passed its time by ``expire_after``."""
    def step(batch: DataFrame, before: DataFrame, results: Callable[[], DataFrame]) -> DataFrame:
        # One open row without a transaction's rows keeps the highest time of each input.
        own = F.coalesce("pay_seq", "receipt_seq").isNotNull()
        high = before.where(~own).agg(F.max("pay_ts"), F.max("receipt_ts")).first()
        now = batch.agg(*[F.max(F.when(F.col("side") == s, F.col("ts"))) for s in (0, 1)]).first()
        old = [F.lit(x).cast("long") for x in high]
        end = [max((x for x in pair if x is not None), default=None) for pair in zip(high, now)]
        fresh = joins.high_marks(batch).withColumn(
            "_wm", joins.slower(F.greatest("_mp", old[0]), F.greatest("_mr", old[1]), delay)).drop("_mp", "_mr")
        waiting = before.where(own).select(
            "tx_id", F.when(F.col("pay_seq").isNotNull(), 0).otherwise(1).alias("side"),
            F.coalesce("pay_seq", "receipt_seq").alias("seq"), F.coalesce("pay_ts", "receipt_ts").alias("ts"), "order_id",
            "pay_channel", F.lit(None).cast("long").alias("_wm"))
        over = F.lit(None if None in end else min(end) - delay) > F.coalesce("pay_ts", "receipt_ts") + expire_after
        kind = F.when(F.col("kind") != "pending", F.col("kind")).when(over, "alone").otherwise(OPEN)
        marks = batch.sparkSession.createDataFrame([(*end, OPEN)], "pay_ts long, receipt_ts long, kind string")
        return joins.match_pending(fresh.unionByName(waiting), expire_after).withColumn("kind", kind).unionByName(
            marks, allowMissingColumns=True)

    results, rest = run_steps(joins.tagged_union(payments, receipts), path, PAYMENTS, step)
    rest = rest.where("pay_seq IS NOT NULL OR receipt_seq IS NOT NULL").withColumn("kind", F.lit("alone"))
    return results.drop("batch").unionByName(rest)


BOARD = "window_start long, item_id long, cnt long, rk int, user_id long, ts long, seq long"


def hot_item_board(behavior: DataFrame, path: str, size: int = 30, slide: int = 10, delay: int = 2, allowed: int = 2,
                   n: int = 3) -> tuple[DataFrame, DataFrame]:
    """The ``n`` most viewed items of each sliding window. A ranking is published when the
    watermark passes its window's end, and again whenever views that come up to ``allowed``
    seconds later change its window. Returns the board as it stands (window_start, window_end,
    rk, item_id, cnt), and the views too late for all their windows.

    Only the counts of windows that still take views are handed on."""
    def ranked(counts: DataFrame) -> DataFrame:
        order = Window.partitionBy("window_start").orderBy(F.desc("cnt"), "item_id")
        return counts.withColumn("rk", F.row_number().over(order))

    def step(batch: DataFrame, before: DataFrame, results: Callable[[], DataFrame]) -> DataFrame:
        # One open row without a window keeps the highest time.
        old = before.where("window_start IS NULL").agg(F.max("ts")).first()[0]
        high = max((x for x in (old, batch.agg(F.max("ts")).first()[0]) if x is not None), default=None)
        rows = lateness.with_high_mark(batch.select("user_id", "item_id", "behavior", "ts", "seq"), "seq", "ts").where("behavior = 'pv'")
        mark, starts = F.greatest("_M", F.lit(old).cast("long")), window_starts("ts", size, slide)

        def takes(start: Column) -> Column:
            return mark.isNull() | (mark - delay < start + size + allowed)
        rows = rows.withColumn("windows", F.filter(starts, takes))
        late = rows.where(F.size("windows") == 0).select("user_id", "item_id", "ts", "seq", F.lit("late").alias("kind"))

        # Views are counted for each slide before they spread to its windows.
        counts = rows.groupBy("windows", "item_id").agg(F.count("*").alias("cnt")).select(
            F.explode("windows").alias("window_start"), "item_id", "cnt", F.lit(True).alias("new"))
        counts = counts.unionByName(before.where("window_start IS NOT NULL").select("window_start", "item_id", "cnt", F.lit(False).alias("new")))
        counts = ranked(counts.groupBy("window_start", "item_id").agg(F.sum("cnt").alias("cnt"), F.max("new").alias("new")))
        end, watermark = F.col("window_start") + size, F.lit(high).cast("long") - delay
        changed = F.max("new").over(Window.partitionBy("window_start")) | F.coalesce(end > F.lit(old).cast("long") - delay, F.lit(True))
        kinds = F.array_compact(F.array(F.when((F.col("rk") <= n) & (end <= watermark) & changed, "board"),
                                        F.when(watermark < end + allowed, OPEN)))
        counts = counts.withColumn("kinds", kinds).select("window_start", "item_id", "cnt", "rk", F.explode("kinds").alias("kind"))
        top = batch.sparkSession.createDataFrame([(high, OPEN)], "ts long, kind string")
        return counts.unionByName(late, allowMissingColumns=True).unionByName(top, allowMissingColumns=True)

    results, rest = run_steps(behavior, path, BOARD, step)
    current = ranked(rest.where("window_start IS NOT NULL").drop("rk")).where(F.col("rk") <= n).withColumn("batch", F.lit(1 << 62))
    board = results.where("kind = 'board'").drop("kind").unionByName(current)
    newest = F.max("batch").over(Window.partitionBy("window_start"))
    board = board.withColumn("newest", newest).where("batch = newest").select(
        "window_start", (F.col("window_start") + size).alias("window_end"), F.col("rk").cast("int").alias("rk"), "item_id", "cnt")
    return board, results.where("kind = 'late'").select("user_id", "item_id", "ts", "seq")


LABELS = "seq long, id string, ts long, temperature double, flag string, flag_ts long"


def label_readings(readings: DataFrame, switch: DataFrame, path: str) -> DataFrame:
    """Readings with the ``flag`` of the switch row in force at their time (null before the
    first), both sides read as streams. A switch row that arrives after readings of its time
    labels them anew. The switch rows, which are few, are handed on; readings are not."""
    def step(batch: DataFrame, before: DataFrame, results: Callable[[], DataFrame]) -> DataFrame:
        fresh = batch.where("seq IS NULL").select("flag", "flag_ts")
        flags = before.select("flag", "flag_ts").unionByName(fresh).distinct()
        columns = ["seq", "id", "ts", "temperature"]
        rows = batch.where("seq IS NOT NULL").select(*columns)
        since = fresh.agg(F.min("flag_ts")).first()[0]
        if since is not None:
            rows = rows.unionByName(results().where(F.col("ts") >= since).select(*columns).distinct())
        labelled = joins.asof_label(rows, flags, "ts", "flag_ts", "flag", "flag").withColumn("kind", F.lit("label"))
        return labelled.unionByName(flags.withColumn("kind", F.lit(OPEN)), allowMissingColumns=True)

    both = readings.select("seq", "id", "ts", "temperature").unionByName(
        switch.select("flag", F.col("ts").alias("flag_ts")), allowMissingColumns=True)
    results, _ = run_steps(both, path, LABELS, step)
    newest = F.max(F.struct("batch", "id", "ts", "temperature", "flag")).alias("r")
    return results.groupBy("seq").agg(newest).select("seq", "r.id", "r.ts", "r.temperature", "r.flag")


SUMS = ("seq long, id string, ts long, vc double, done boolean, total_rows double, total_time double, last_rows double, "
        "last_span double")


def rolling_sums(readings: DataFrame, path: str, delay: int = 2000, span: int = 5000) -> tuple[DataFrame, DataFrame]:
    """With each reading, sums of ``vc`` over its sensor's readings in event-time order: all up to
    this one (total_rows), all up to its time (total_time), this one and three before it
    (last_rows), and those of the last ``span`` ms (last_span). A reading is published once the
    watermark has passed its time, and never revised. Returns these, and the readings that came
    more than ``delay`` ms behind the highest time, which count nowhere.

    Besides what isn't published yet, each sensor's readings of the last ``span`` ms, or its last
    three, are handed on; the first of them stands for all before it by its total."""
    def sums(rows: DataFrame, mark: int | None) -> DataFrame:
        """rows: with ``late``; ``done`` if published before. Adds ``now``: published with this batch."""
        key, b = ["id", "late"], scan.plan_buckets(rows.select("ts"), "ts")
        now = ~F.col("late") & ~F.col("done") & (F.lit(True) if mark is None else F.col("ts") < mark - delay)
        x = scan.neighbours(rows.withColumn("now", now), key, ["ts", "seq"], ["vc", "ts"], lags=3, leads=3, buckets=b)
        first = F.col("done") & F.col("prev1_ts").isNull()
        x = x.withColumn("last_rows", sum_present("vc", "prev1_vc", "prev2_vc", "prev3_vc")).withColumn(
            "worth", F.when(first, F.col("total_rows")).otherwise(F.col("vc"))).drop("total_rows", "total_time", "last_span")
        x = stage(x, "rolling-sums")  # each of the following reads it twice
        x = scan.running(x, key, ["ts", "seq"], {"total_rows": ("sum", F.col("worth"))}, buckets=b)
        x = scan.running(x, key, ["ts"], {"total_time": ("sum", F.col("worth"))}, peers=True, buckets=b)
        return scan.over_span(x, key, "ts", span, {"last_span": dsum("vc")}, buckets=b)

    def step(batch: DataFrame, before: DataFrame, results: Callable[[], DataFrame]) -> DataFrame:
        fresh = batch.select("seq", "id", "ts", "vc", F.lit(None).cast("boolean").alias("done"))
        # The row with the highest time is always handed on, so the marks of earlier batches are here.
        rows = lateness.with_high_mark(fresh.unionByName(before, allowMissingColumns=True), "seq", "ts")
        late = F.coalesce(F.col("done").isNull() & (F.col("ts") < F.col("_M") - delay), F.lit(False))
        rows = rows.withColumn("late", late).withColumn("done", F.coalesce("done", F.lit(False))).drop("_M")
        mark = fresh.select("ts").unionByName(before.select("ts")).agg(F.max("ts")).first()[0]
        x = sums(rows, mark)
        passed = mark - delay if mark is not None else 0
        among_last = F.col("next3_ts").isNull() | (F.col("next3_ts") >= passed)
        keep = ~F.col("late") & ((F.col("ts") >= passed - span) | among_last)
        kinds = F.array_compact(F.array(F.when(F.col("late"), "late"),
                                        F.when(F.col("now"), "reading"), F.when(keep, OPEN)))
        return x.withColumn("done", F.col("done") | F.col("now")).withColumn("kind", F.explode(kinds)).select(
            *[c.split()[0] for c in SUMS.split(", ")], "kind")

    results, rest = run_steps(readings, path, SUMS, step, ["seq"])
    columns = ["seq", "id", "ts", "vc", "total_rows", "total_time", "last_rows", "last_span"]
    rest = sums(rest.withColumn("late", F.lit(False)), None).where("now")
    return (results.where("kind = 'reading'").select(*columns).unionByName(rest.select(*columns)),
            results.where("kind = 'late'").select("seq", "id", "ts", "vc"))
