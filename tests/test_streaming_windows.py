"""Streaming window jobs end with the same results as the batch jobs once
a closing row moves the watermark past every window."""

import os

from conftest import data_dir
from kestrel.plans import JOBS
from kestrel.sources import read_feed
from kestrel.sources.schemas import USER_BEHAVIOR, WATER_LEVELS
from kestrel.streaming import windows as sw
from kestrel.streaming.jobs import hot_items_stream, read_ranked_batches

FAR = 10 ** 12


def _two_file_stream(spark, tmp_path, df, closing_row, schema):
    src = tmp_path / "src"
    df.coalesce(1).write.parquet(str(src / "part0"))
    spark.createDataFrame([closing_row], schema).write.parquet(str(src / "part1"))
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .parquet(str(src / "*")))


def test_tumbling_window_stream_equals_batch(spark, tmp_path):
    base = os.path.join(data_dir(), "sf0.001")
    w = read_feed(spark, base, "water_levels")
    stream = _two_file_stream(spark, tmp_path, w, ("closing", FAR * 1000, None, -1, -1),
                              WATER_LEVELS)
    agg = sw.window_aggregate_stream(stream, ["id"], "ts", "ms", 5000, None, 10 ** 9,
                                     sw.count_and_sum("vc"))
    q = (agg.writeStream.format("memory").queryName("tumble_out").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.table("tumble_out").collect())
    exp = sorted(tuple(r) for r in JOBS["water_tumble_sum"](spark, base).collect())
    assert got == exp


def test_hot_items_stream_equals_batch(spark, tmp_path):
    base = os.path.join(data_dir(), "sf0.001")
    ub = read_feed(spark, base, "user_behavior")
    stream = _two_file_stream(spark, tmp_path, ub, (0, -1, 0, "pv", FAR, -1), USER_BEHAVIOR)
    out = str(tmp_path / "out")
    hot_items_stream(stream, out, str(tmp_path / "ck"), delay_s=10 ** 7)
    got = sorted(tuple(r) for r in read_ranked_batches(spark, out).select(
        "window_start", "window_end", "item_id", "cnt", "rk").collect())
    exp = sorted(tuple(r) for r in JOBS["hot_items_top3"](spark, base).collect())
    assert got == exp


def test_running_stream_equals_batch(spark, tmp_path):
    from kestrel.sources.schemas import TEMPERATURES
    from kestrel.streaming.running import running_stream
    base = os.path.join(data_dir(), "sf0.001")
    t = read_feed(spark, base, "temperatures")
    src = tmp_path / "src"
    t.where("seq % 2 = 0").write.parquet(str(src / "part0"))
    t.where("seq % 2 = 1").write.parquet(str(src / "part1"))
    stream = spark.readStream.schema(TEMPERATURES).option("maxFilesPerTrigger", 1).parquet(
        str(src / "*"))
    q = (running_stream(stream, "id", "seq", "temperature").writeStream.format("memory")
         .queryName("running_out").option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = {r.seq: r for r in spark.table("running_out").collect()}
    # Two micro-batches: per sensor, the even-seq rows (in order) come first.
    rows = sorted(t.collect(), key=lambda r: (r.seq % 2, r.seq))
    state = {}
    assert len(got) == len(rows)
    for r in rows:
        c, n, tot, mx = state.get(r.id, (0, 0, 0.0, None))
        c += 1
        if r.temperature is not None:
            n, tot = n + 1, tot + r.temperature
            mx = r.temperature if mx is None else max(mx, r.temperature)
        state[r.id] = (c, n, tot, mx)
        g = got[r.seq]
        assert (g.cnt, g.n_values, g.max_value) == (c, n, mx)
        assert (g.avg_value is None) == (n == 0)
        if n:
            assert abs(g.avg_value - tot / n) < 1e-9


def test_session_window_stream_equals_batch(spark, tmp_path):
    base = os.path.join(data_dir(), "sf0.001")
    w = read_feed(spark, base, "water_levels")
    stream = _two_file_stream(spark, tmp_path, w, ("closing", FAR * 1000, None, -1, -1),
                              WATER_LEVELS)
    agg = sw.session_aggregate_stream(stream, ["id"], "ts", "ms", 5000, 10 ** 9,
                                      sw.count_and_sum("vc"))
    q = (agg.writeStream.format("memory").queryName("session_out").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.table("session_out").collect())
    exp = sorted(tuple(r) for r in JOBS["water_session_sum"](spark, base).collect())
    assert got == exp


def test_allowed_lateness_stream_revises_windows(spark, tmp_path):
    from kestrel.sources.schemas import WATER_LEVELS as S
    src = tmp_path / "src"
    # First batch: two rows of window [0, 30000); second batch: a later row
    # that moves the watermark, plus a late row of the first window.
    spark.createDataFrame([("s", 1000, 1.0, 1, 1), ("s", 2000, 2.0, 2, 2)], S).write.parquet(
        str(src / "a"))
    spark.createDataFrame([("s", 31000, 5.0, 3, 3), ("s", 3000, 4.0, 4, 4)], S).write.parquet(
        str(src / "b"))
    stream = spark.readStream.schema(S).option("maxFilesPerTrigger", 1).parquet(str(src / "*"))
    agg = sw.allowed_lateness_stream(stream, ["id"], "ts", "ms", 30000, None, 0, 2000,
                                     sw.count_and_sum("vc"))
    q = (agg.writeStream.format("memory").queryName("late_out").outputMode("update")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    rows = sorted(tuple(r) for r in spark.table("late_out").collect())
    # Window 0 is emitted on time (2 rows) and revised with the late row (3 rows).
    assert ("s", 0, 30000, 2, 3.0) in rows and ("s", 0, 30000, 3, 7.0) in rows
