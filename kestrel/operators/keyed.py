"""General keyed processing: user logic with value, list, map, reducing and
aggregating state, event-time timers, side outputs and state expiry.

A processor is a small class with ``on_row(state, row)`` and
``on_timer(state, time)`` that returns output rows (each with a ``tag``:
the main output or a side output). The same processor runs

* in batch, folded per key over partitions sorted by (key, order)
  (:func:`kestrel.operators.fold.keyed_fold`), and
* on a stream, with its state kept per key by Spark's state store
  (:func:`process_stream`).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from .fold import keyed_fold


class SensorProcessor:
    """Per sensor, over readings in arrival order:

    * value state: the previous non-null temperature;
    * list state: the last ``recent`` non-null temperatures;
    * map state: how often each whole degree was seen, entries expiring after
      ``ttl`` seconds of event time without an update (refreshed on write);
    * reducing state: the highest temperature;
    * aggregating state: the running mean (sum, count);
    * timer: an event-time timer ``idle`` seconds after the latest reading
      (re-registered on every reading) fires a 'timer' side-output row when the
      sensor stays silent that long;
    * side output 'alert': a jump of at least ``jump`` degrees.
    """

    OUTPUT = T.StructType([
        T.StructField("tag", T.StringType()), T.StructField("id", T.StringType()),
        T.StructField("seq", T.LongType()), T.StructField("ts", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("prev_temperature", T.DoubleType()),
        T.StructField("recent", T.ArrayType(T.DoubleType())),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("degrees_seen", T.IntegerType()),
        T.StructField("fire_ts", T.LongType()),
    ])

    def __init__(self, recent: int = 3, ttl: int = 60, idle: int = 10, jump: float = 10.0):
        self.recent, self.ttl, self.idle, self.jump = recent, ttl, idle, jump

    @staticmethod
    def new_state() -> dict:
        return {"prev": None, "recent": [], "degrees": {}, "max": None, "sum": 0.0, "n": 0,
                "timer": None, "high_ts": None}

    def _row(self, tag, key, st, r=None, fire_ts=None):
        return {"tag": tag, "id": key, "seq": r["seq"] if r else None,
                "ts": r["ts"] if r else None, "temperature": r["temperature"] if r else None,
                "prev_temperature": st["prev"], "recent": list(st["recent"]),
                "max_temperature": st["max"],
                "avg_temperature": st["sum"] / st["n"] if st["n"] else None,
                "degrees_seen": len(st["degrees"]), "fire_ts": fire_ts}

    def on_timer(self, key, st, time):
        st["timer"] = None
        return [self._row("timer", key, st, fire_ts=time)]

    def on_row(self, key, st, r) -> list[dict]:
        out = []
        ts = r["ts"]
        if st["timer"] is not None and ts >= st["timer"]:
            out += self.on_timer(key, st, st["timer"])
        # State expiry: drop degree entries not written for ttl seconds.
        st["degrees"] = {d: t for d, t in st["degrees"].items() if ts - t < self.ttl}
        t = r["temperature"]
        prev = st["prev"]
        if t is not None:
            st["recent"] = (st["recent"] + [t])[-self.recent:]
            st["degrees"][str(int(t // 1))] = ts
            st["max"] = t if st["max"] is None else max(st["max"], t)
            st["sum"] += t
            st["n"] += 1
        row = self._row("main", key, st, r)
        row["prev_temperature"] = prev
        out.append(row)
        if t is not None and prev is not None and abs(t - prev) >= self.jump:
            out.append({**row, "tag": "alert"})
        if t is not None:
            st["prev"] = t
        st["timer"] = ts + self.idle
        return out

    def on_end(self, key, st) -> list[dict]:
        return self.on_timer(key, st, st["timer"]) if st["timer"] is not None else []


def process(df: DataFrame, key: str, order: str, processor: SensorProcessor | None = None
            ) -> DataFrame:
    """Batch form: fold each key's rows in ``order``; pending timers fire at
    the end of input."""
    proc = processor or SensorProcessor()

    def step(k, rows):
        st = proc.new_state()
        for r in rows:
            yield from proc.on_row(k[0], st, r)
        yield from proc.on_end(k[0], st)

    return keyed_fold(df, [key], [order], step, proc.OUTPUT)


class StoredProcessor(StatefulProcessor):
    """Runs a processor with its state in Spark's state store: single values, a list, a map with
    one entry for each degree, and an event-time timer that also fires for silent keys."""

    VALUES = {"prev": "double", "max": "double", "sum": "double", "n": "long", "timer": "long", "high_ts": "long"}

    def __init__(self, processor: SensorProcessor, order: str):
        self.processor, self.order = processor, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.values = handle.getValueState("values", ", ".join(f"{k} {t}" for k, t in self.VALUES.items()))
        self.recent = handle.getListState("recent", "temperature double")
        self.degrees = handle.getMapState("degrees", "degree string", "ts long")

    @staticmethod
    def _clock(ts: int) -> int:
        """Event time for Spark. Its watermark starts at 0 and drops rows of that time, so one
        second is added."""
        return (ts + 1) * 1000

    def _load(self) -> dict:
        state, values = self.processor.new_state(), self.values.get()
        if values is not None:
            state |= dict(zip(self.VALUES, values))
            state["recent"] = [x[0] for x in self.recent.get()]
            state["degrees"] = {k[0]: v[0] for k, v in self.degrees.iterator()}
        return state

    def _save(self, state: dict, before: dict) -> None:
        self.values.update(tuple(state[k] for k in self.VALUES))
        if state["recent"] != before["recent"]:
            self.recent.put([(x,) for x in state["recent"]])
        for degree in before["degrees"].keys() - state["degrees"].keys():
            self.degrees.removeKey((degree,))
        for degree, ts in state["degrees"].items():
            if before["degrees"].get(degree) != ts:
                self.degrees.updateValue((degree,), (ts,))
        if state["timer"] != before["timer"]:
            if before["timer"] is not None:
                self.handle.deleteTimer(self._clock(before["timer"]))
            if state["timer"] is not None:
                self.handle.registerTimer(self._clock(state["timer"]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before, state = self._load(), self._load()
        for row in sorted((r.asDict() for r in rows), key=lambda r: r[self.order]):
            yield from (Row(**out) for out in self.processor.on_row(key[0], state, row))
        self._save(state, before)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        before, state = self._load(), self._load()
        if state["timer"] is not None and self._clock(state["timer"]) == expiredTimerInfo.getExpiryTimeInMs():
            yield from (Row(**out) for out in self.processor.on_timer(key[0], state, state["timer"]))
            self._save(state, before)

    def close(self) -> None:
        pass


def process_stream(stream: DataFrame, key: str, order: str, processor: SensorProcessor | None = None,
                   delay: int = 60) -> DataFrame:
    """Streaming form: each micro-batch's rows of a key are taken in ``order``. Timers fire once
    the watermark, the highest event time minus ``delay`` seconds, has passed; rows behind the
    watermark of earlier batches are dropped. Needs the RocksDB state store."""
    proc = processor or SensorProcessor()
    rows = stream.withColumn("_at", F.timestamp_seconds(F.col("ts") + 1)).withWatermark("_at", f"{delay} seconds")
    return rows.groupBy(key).transformWithState(StoredProcessor(proc, order), proc.OUTPUT, "append", "eventTime")
