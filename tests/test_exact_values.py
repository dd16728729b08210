"""Values that must come through unchanged, on made-up rows."""

import pytest
from pyspark.sql import types as T

from kestrel.functions.columns import dsum, parse_reading, words
from kestrel.operators.fold import keyed_fold
from kestrel.plans import JOBS
from kestrel.session import local_path
from kestrel.sinks.files import append_csv, read_csv


def test_sums_of_any_size(spark):
    df = spark.createDataFrame([(1, 1e27), (1, 1e27), (2, 1e-13), (2, 2e-13), (3, None)], "k int, v double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(dsum("v")).collect()}
    assert got[1] == 2e27 and abs(got[2] - 3e-13) < 1e-25 and got[3] is None


def test_long_timestamps_parse(spark):
    lines = ["s,0000000001777852800,1.5", "s,9223372036854775807,1", "s,9223372036854775808,1"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(parse_reading("line")).collect()]
    assert [(r["valid"], r["ts_raw"]) for r in got] == [(True, 1777852800), (True, 9223372036854775807), (False, None)]


def test_words_before_a_line_end(spark):
    got = spark.createDataFrame([("foo \r",), (" a,b\t",)], "line string").select(words("line")).collect()
    assert [r[0] for r in got] == [["foo", "\r"], ["a", "b"]]


def test_folds_keep_large_integers(spark):
    df = spark.createDataFrame([(1, 9007199254740993), (1, None)], "k int, v long")
    schema = T.StructType([T.StructField("v", T.LongType())])
    got = keyed_fold(df, ["k"], ["v"], lambda key, rows: ({"v": r["v"]} for r in rows), schema)
    assert {r[0] for r in got.collect()} == {9007199254740993, None}


def test_csv_keeps_white_space_and_empty_text(spark, tmp_path):
    rows = {(" s1 ", 1.0), ("", 2.0), (None, None), ('a"b,c', 3.0)}
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("vc", T.DoubleType())])
    append_csv(spark.createDataFrame(list(rows), schema), str(tmp_path / "out"))
    assert {tuple(r) for r in read_csv(spark, str(tmp_path / "out"), schema).collect()} == rows


def test_shared_storage_has_no_local_path():
    import pytest
    assert local_path("file:///a/b") == "/a/b"
    with pytest.raises(ValueError):
        local_path("hdfs://nn/ck/x")


def test_minute_sums_of_very_large_and_small_levels(spark, feeds):
    base = feeds(water_levels=[("a", 0, 1e27, 1, 0), ("b", 0, 1e-13, 2, 0), ("b", 1, 2e-13, 3, 0)])
    got = {r["id"]: r["sum_vc"] for r in JOBS["water_tumble_sql_minute"](spark, base).collect()}
    assert got == {"a": 1e27, "b": pytest.approx(3e-13)}
