"""Jobs that keep state for each key for as long as the stream runs: alerts with timers,
sessions that late rows correct, and the changes of an outer join.

The state lies in Spark's state store and is saved with the checkpoint. Where the order of a
key's new rows matters, they are put together and sorted, so limit the files of a batch
(``maxFilesPerTrigger``) after a long stop. Sessions and join changes keep many keys in one entry of
the state, as each call of a processor has a price. Processors take rows one by one or as pandas frames.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from .steps import run

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


GROUPS, NO_KEY = 16_384, -1


def key_group(key: str) -> Column:
    """The group of keys that share one entry of the state; null has one of its own. Each call of
    a processor costs far more than a row, so many keys with few rows each are taken together."""
    return F.when(F.col(key).isNull(), NO_KEY).otherwise(F.pmod(F.hash(key), F.lit(GROUPS)))


def keep_state(rows: DataFrame, key: str, processor: StatefulProcessor, path: str, timers: str = "none",
               frames: bool = False) -> DataFrame:
    """Run ``processor`` for each ``key`` over everything available, going on from the last run
    over the same path, and return all that it has put out. ``frames``: it takes pandas frames."""
    spark = rows.sparkSession
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS)  # the store that keeps lists, maps and timers
    try:
        groups = rows.groupBy(key)
        out = (groups.transformWithStateInPandas if frames else groups.transformWithState)(processor, processor.SCHEMA, "append", timers)
        run(out.writeStream.format("parquet").option("path", path + "/out").option("checkpointLocation", path + "/checkpoint"))
    finally:
        spark.conf.set(PROVIDER, before)
    return spark.read.schema(processor.SCHEMA).parquet(path + "/out")


def stored_state(spark: SparkSession, path: str, name: str) -> DataFrame:
    """What a state variable holds after the last batch: ``key`` and ``value``."""
    return spark.read.format("statestore").option("stateVarName", name).load(path + "/checkpoint")


class RiseTimers(StatefulProcessor):
    """For each key: the last value, and a timer that a rise sets and a fall cancels."""

    SCHEMA = "id string, fire_ms long, start_seq long"

    def __init__(self, after: int):
        self.after = after

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "value double")
        self.timer = handle.getValueState("timer", "fire_ms long, start_seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(rows)).sort_values("seq", kind="stable")
        value, clock, seq = (rows[c].to_numpy() for c in ("value", "clock", "seq"))
        last, timer = self.last.get(), self.timer.get()
        before = np.append(value[0] if last is None else last[0], value[:-1])
        up = value > before
        up[0] |= last is None  # the first value counts as a rise
        rises, falls, high = np.flatnonzero(up), np.flatnonzero(value < before), np.maximum.accumulate(clock)
        stored, fired, at = timer, [], 0
        while True:  # once for each timer, not for each row
            if timer is None:
                k = np.searchsorted(rises, at)
                if k == len(rises):
                    break
                timer, at = (int(clock[rises[k]]) + self.after, int(seq[rises[k]])), rises[k] + 1
            due = int(np.searchsorted(high, timer[0]))
            if due < at:  # the clock has gone back since
                later = np.flatnonzero(clock[at:] >= timer[0])
                due = at + int(later[0]) if len(later) else len(clock)
            k = np.searchsorted(falls, at)
            fall = falls[k] if k < len(falls) else len(clock)
            if min(due, fall) == len(clock):
                break
            if due <= fall:
                fired.append(timer)
                at = due  # this row comes after the alert
            else:
                at = fall + 1
            timer = None
        self.last.update((float(value[-1]),))
        if timer != stored:
            if stored is not None:
                self.handle.deleteTimer(stored[0])
            if timer is None:
                self.timer.clear()
            else:
                self.timer.update(timer)
                self.handle.registerTimer(timer[0])
        if fired:
            yield pd.DataFrame([(key[0], *t) for t in fired], columns=["id", "fire_ms", "start_seq"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        timer = self.timer.get()
        if timer is not None and timer[0] == expiredTimerInfo.getExpiryTimeInMs():
            self.timer.clear()
            yield pd.DataFrame([(key[0], *timer)], columns=["id", "fire_ms", "start_seq"])

    def close(self) -> None:
        pass


def rise_alerts(levels: DataFrame, path: str, after: int = 5000, jitter: int = 1000) -> DataFrame:
    """Alerts for sensors whose level hasn't fallen for ``after`` ms since a rise, by the clock
    ``proc_ms`` at which readings were read. A timer also fires while its sensor is silent, once
    other sensors' readings show that its time has passed. The clock may go back by up to
    ``jitter`` ms between batches.

    Every reading goes to the main output, the folder ``main``, as it is. Returns the alerts: id,
    fire_ms, start_seq; timers still running after all input count as fired."""
    run(levels.writeStream.format("parquet").option("path", path + "/main").option("checkpointLocation", path + "/main-checkpoint"))
    rows = levels.where("vc IS NOT NULL").select(
        "id", "seq", F.col("proc_ms").alias("clock"), F.col("vc").alias("value"), F.timestamp_millis("proc_ms").alias("at"))
    fired = keep_state(rows.withWatermark("at", f"{jitter} milliseconds"), "id", RiseTimers(after), path, "eventTime", frames=True)
    running = stored_state(levels.sparkSession, path, "timer").select("key.id", "value.fire_ms", "value.start_seq")
    return fired.unionByName(running)


class Sessions(StatefulProcessor):
    """For each group of users: their sessions, to which new rows are joined whatever their time.
    Rows are added frame by frame, so memory grows with the sessions and not with the rows."""

    SCHEMA = "user_id long, version long, session_start long, session_end long, events long, items long, views long, purchases long"
    FIGURES = ["user_id", "session_start", "session_end", "events", "views", "purchases"]

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("sessions", "version long, figures array<long>, sizes array<long>, items array<long>")

    def _join(self, figures: np.ndarray, owner: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """figures: a row per session; items and the session that each belongs to. Sessions of a
        user at most the gap apart become one."""
        order = np.lexsort((figures[:, 1], figures[:, 0]))
        figures = figures[order]
        user, start = figures[:, 0], figures[:, 1]
        reach = pd.Series(figures[:, 2]).groupby(user).cummax().to_numpy()
        first = np.flatnonzero(np.append(True, (user[1:] != user[:-1]) | (start[1:] > reach[:-1] + self.gap)))
        joined = np.column_stack([figures[first, :2], np.maximum.reduceat(figures[:, 2], first),
                                  np.add.reduceat(figures[:, 3:], first)])
        group = np.empty(len(order), np.int64)
        group[order] = np.searchsorted(first, np.arange(len(order)), side="right") - 1
        owner = group[owner]
        order = np.lexsort((items, owner))
        owner, items = owner[order], items[order]
        new = np.append(True, (owner[1:] != owner[:-1]) | (items[1:] != items[:-1]))
        return joined, owner[new], items[new]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored, width = self.state.get(), len(self.FIGURES)
        version, figures, owner, items = 0, np.zeros((0, width), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if stored is not None:
            version, figures = stored[0] + 1, np.array(stored[1], np.int64).reshape(-1, width)
            owner, items = np.repeat(np.arange(len(figures)), stored[2]), np.array(stored[3], np.int64)
        old = {tuple(f) for f in figures.tolist()}
        for frame in rows:
            user, item, ts, view, purchase = (frame[c].astype(np.int64).to_numpy() for c in ("user", "item_id", "ts", "view", "purchase"))
            new = np.column_stack([user, ts, ts, np.ones_like(ts), view, purchase])
            figures, owner, items = self._join(np.concatenate([figures, new]), np.append(owner, len(figures) + np.arange(len(new))),
                                               np.append(items, item))
        sizes = np.bincount(owner, minlength=len(figures))
        now = figures.tolist()
        self.state.update((version, figures.ravel().tolist(), sizes.tolist(), items.tolist()))
        changed = [k for k, f in enumerate(now) if tuple(f) not in old]
        # Starts that are none any more: their sessions became part of earlier ones.
        gone = sorted({f[:2] for f in old} - {tuple(f[:2]) for f in now})
        out = np.zeros((len(changed) + len(gone), width + 1), np.int64)
        out[:len(changed)] = np.column_stack([figures, sizes])[changed]
        out[len(changed):, :2] = np.array(gone, np.int64).reshape(-1, 2)
        out = pd.DataFrame(out, columns=[*self.FIGURES, "items"]).assign(version=version)
        if key[0] == NO_KEY:
            out["user_id"] = pd.array([None] * len(out), "Int64")
        yield out[["user_id", "version", "session_start", "session_end", "events", "items", "views", "purchases"]]

    def close(self) -> None:
        pass


def sessions(behavior: DataFrame, path: str, gap: int = 1800) -> DataFrame:
    """Each user's sessions, split where more than ``gap`` seconds pass between two rows. A late
    row of any age lengthens a session or joins two, and the sessions published before are
    replaced. Returns them as they stand: user_id, session_start, session_end, events, items
    (distinct), views, purchases."""
    rows = behavior.select(key_group("user_id").alias("group"), F.coalesce("user_id", F.lit(0)).alias("user"), "item_id", "ts",
                           *[F.col("behavior").eqNullSafe(b).cast("int").alias(c) for b, c in (("pv", "view"), ("buy", "purchase"))])
    changes = keep_state(rows, "group", Sessions(gap), path, frames=True)
    last = F.row_number().over(Window.partitionBy("user_id", "session_start").orderBy(F.desc("version")))
    return changes.withColumn("nth", last).where("nth = 1 AND events > 0").drop("nth", "version")


class OuterJoinChanges(StatefulProcessor):
    """For each group of transactions: the rows of both sides so far. What a batch adds to a group
    is one entry of its list, with a list for each column, as an entry costs far more than a value."""

    SCHEMA = ("seq long, op string, tx_id string, order_id long, pay_ts long, pay_seq long, receipt_ts long, "
              "pay_channel string, receipt_seq long")
    CHANGE = Row("seq", "op", "tx_id", "order_id", "pay_ts", "pay_seq", "receipt_ts", "pay_channel", "receipt_seq")
    COLUMNS = ["tx_id", "side", "seq", "ts", "order_id", "pay_channel"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rows = handle.getListState("rows", "tx_id array<string>, side array<int>, seq array<long>, ts array<long>, "
                                                "order_id array<long>, pay_channel array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        fresh: dict[str | None, list[tuple]] = {}
        for r in rows:
            row = r[:len(self.COLUMNS)]
            fresh.setdefault(row[0], []).append(row)
        seen = {tx: ([], []) for tx in fresh}
        for entry in self.rows.get():
            for row in zip(*entry):
                if row[0] in seen:
                    seen[row[0]][row[1]].append(row)
        for tx, new in fresh.items():
            new.sort(key=lambda r: (r[2], r[1]))
            yield from self._changes(new, seen[tx])
        self.rows.appendValue(tuple(map(list, zip(*(row for new in fresh.values() for row in new)))))

    def _changes(self, fresh: list[tuple], seen: tuple[list[tuple], list[tuple]]) -> Iterator[Row]:
        """What the new rows of a transaction change, in their order; ``seen``: its earlier rows by side."""
        none = (None,) * len(self.COLUMNS)

        def change(op: str, row: tuple, other: tuple) -> Row:
            pay, receipt = (row, other) if side == 0 else (other, row)
            return self.CHANGE(seq, op, tx, pay[4], pay[3], pay[2], receipt[3], receipt[5], receipt[2])
        for row in fresh:
            tx, side, seq = row[:3]
            others = seen[1 - side]
            if not seen[side]:  # until now, all of the other side stood alone
                yield from (change("-", none, other) for other in others)
            yield from (change("+", row, other) for other in others or [none])
            seen[side].append(row)

    def close(self) -> None:
        pass


def outer_join_changes(rows: DataFrame, path: str) -> DataFrame:
    """The changes that keep a full outer join of payments and receipts (side 0 and 1 of ``rows``)
    on ``tx_id`` current. A row without a partner appears at once, padded with nulls, and is
    withdrawn ('-') before the pair that replaces it. There is no time limit."""
    groups = rows.select(*OuterJoinChanges.COLUMNS, key_group("tx_id").alias("group"))
    return keep_state(groups, "group", OuterJoinChanges(), path)
