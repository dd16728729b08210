"""The general keyed processor: state semantics on hand-built readings, and
the streaming form equal to the batch form."""

from kestrel.operators import keyed
from kestrel.plans import JOBS
from kestrel.sources import stream_feed


def readings():
    # (id, ts, temperature, seq): a jump, a null, an idle gap and a second sensor.
    return [("a", 0, 1.0, 1), ("a", 5, 12.0, 2), ("a", 6, None, 3), ("b", 7, -3.0, 4),
            ("a", 100, 12.5, 5)]


def test_state_kinds_and_side_outputs(spark, feeds):
    base = feeds(temperatures=readings())
    out = JOBS["keyed_process_state"](spark, base).collect()
    main = {r.seq: r for r in out if r.tag == "main"}
    assert main[2].prev_temperature == 1.0 and main[2].recent == [1.0, 12.0]
    assert main[3].temperature is None and main[3].recent == [1.0, 12.0]
    assert main[5].max_temperature == 12.5 and main[5].avg_temperature == (1 + 12 + 12.5) / 3
    # Degree entries older than 60 s expired before the reading at ts 100.
    assert main[5].degrees_seen == 1
    assert sorted(r.seq for r in out if r.tag == "alert") == [2]
    timers = sorted((r.id, r.fire_ts) for r in out if r.tag == "timer")
    assert timers == [("a", 16), ("a", 110), ("b", 17)]


def test_stream_equals_batch(spark, feeds, tmp_path):
    base = feeds(temperatures=readings())
    batch = sorted((r.tag, r.seq, r.prev_temperature, r.max_temperature)
                   for r in JOBS["keyed_process_state"](spark, base).collect()
                   if r.tag != "timer")
    q = (keyed.process_stream(stream_feed(spark, base, "temperatures"), "id", "seq")
         .writeStream.format("memory").queryName("keyed_out")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.table("keyed_out").collect()
    stream = sorted((r.tag, r.seq, r.prev_temperature, r.max_temperature)
                    for r in rows if r.tag != "timer")
    assert stream == batch


def test_timers_of_silent_keys_fire_on_a_stream(spark, tmp_path):
    src = str(tmp_path / "readings")

    def run(*rows):
        spark.createDataFrame(rows, "id string, ts long, temperature double, seq long").coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema("id string, ts long, temperature double, seq long").parquet(src)
        q = (keyed.process_stream(stream, "id", "seq", delay=5).writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
        q.awaitTermination()
        out = spark.read.parquet(str(tmp_path / "out"))
        return (sorted((r.id, r.fire_ts) for r in out.where("tag = 'timer'").collect()),
                {r.seq: (r.recent, r.avg_temperature, r.degrees_seen) for r in out.where("tag = 'main'").collect()})
    assert run(("a", 100, 1.0, 1), ("b", 101, 5.0, 2))[0] == []
    timers, main = run(("b", 150, 7.0, 3))  # a is silent; b's own timer fires before its row
    assert timers == [("a", 110), ("b", 111)]
    assert main[3] == ([5.0, 7.0], 6.0, 2)
