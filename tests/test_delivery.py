"""Sinks and continuous jobs: round trips, replays and restarts."""

import json
import os
from pyspark.sql import types as T

from kestrel.plans import JOBS


def test_word_count_survives_restarts(spark, tmp_path):
    """Stop after each file, add the next, restart from the checkpoint: the
    final counts equal a single batch count."""
    from kestrel.streaming.jobs import resumable_word_count
    src = tmp_path / "lines"
    chunks = [[("a b", 1), ("b,c", 2)], [("c c", 3)], [("", 4), ("a\ta", 5)]]
    schema = "line string, line_no long"
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(
            str(src / f"part{i}"))
        lines = spark.readStream.schema(schema).parquet(str(src / "*"))
        res = resumable_word_count(lines, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = sorted(tuple(r) for r in res.collect())
    assert got == [("a", 3), ("b", 2), ("c", 3)]


def test_csv_sink_restart_writes_nothing_twice(spark, tmp_path):
    from kestrel.sinks import files
    from kestrel.sources.schemas import WATER_LEVELS
    src = tmp_path / "src"
    rows = [("s", 1, None, 1, 1), ("s", 2, 2.0, 2, 2)]
    spark.createDataFrame(rows, WATER_LEVELS).write.parquet(str(src / "a"))
    for _ in range(2):
        stream = spark.readStream.schema(WATER_LEVELS).parquet(str(src / "*"))
        files.append_csv(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), ["id", "ts", "vc"])
    back = files.read_csv(spark, str(tmp_path / "out"),
                          T.StructType([WATER_LEVELS[c] for c in ("id", "ts", "vc")]))
    assert sorted(tuple(r) for r in back.collect()) == [("s", 1, None), ("s", 2, 2.0)]


def test_streaming_dedup_equals_batch(spark, feeds, tmp_path):
    from kestrel.sources import stream_feed
    from kestrel.streaming.jobs import dedup_daily_stream
    day = 86_400_000
    rows = [("a", 1, 1.0, 1, 0), ("a", 2, 1.0, 2, day - 1), ("b", 3, None, 3, 5),
            ("a", 4, 2.0, 4, day), ("a", 5, 2.0, 5, 2 * day - 1), ("a", 6, 2.0, 6, 2 * day)]
    base = feeds(water_levels=rows)
    batch = sorted(r.seq for r in JOBS["water_dedup_daily"](spark, base).collect())
    q = (dedup_daily_stream(stream_feed(spark, base, "water_levels"))
         .writeStream.format("memory").queryName("dedup_out")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = sorted(r.seq for r in spark.table("dedup_out").collect())
    assert streamed == batch == [1, 3, 4, 6]
    assert os.path.isdir(str(tmp_path / "ck"))


def test_later_rows_replace_stored_ones(spark, tmp_path):
    from kestrel.sinks import keyed
    index, hashes = str(tmp_path / "index"), str(tmp_path / "hash")
    for rows in ([("a", 1, "9"), ("b", 5, "1")], [("a", 2, "10"), ("b", 4, "2")]):
        df = spark.createDataFrame(rows, "id string, version long, vc string")
        keyed.index_documents(df, "id", lambda: keyed.FileBulkIndex(index, "water"))
        keyed.hset_rows(df, "h", "id", "vc", lambda: keyed.FileHash(hashes))
    assert sorted(map(tuple, keyed.read_index(spark, index, ["vc"]).collect())) == [("a", "10"), ("b", "1")]
    assert sorted(map(tuple, keyed.read_hash(spark, hashes).collect())) == [("h", "a", "10"), ("h", "b", "1")]


def test_mean_is_callable_from_sql(spark):
    from kestrel.operators import udf
    udf.register_mean(spark)
    rows = spark.sql("SELECT k, mean_value(v) FROM VALUES (1, 1.5D), (1, 2.5D), (1, NULL), (2, NULL) AS t(k, v) GROUP BY k").collect()
    assert sorted(map(tuple, rows)) == [(1, 2.0), (2, None)]
