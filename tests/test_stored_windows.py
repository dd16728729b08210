"""Stored window sums over input that comes in several runs, with results worked out by hand."""

import pytest

from kestrel.streaming import jobs, steps, stored


def _feed(spark, path, rows):
    spark.createDataFrame(rows, "id string, ts long, v double, seq long").coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema("id string, ts long, v double, seq long").parquet(path)


def test_late_rows_correct_released_windows_across_restarts(spark, tmp_path):
    feed, out, at = (str(tmp_path / x) for x in ("feed", "out", "checkpoint"))

    def released(rows):
        got = stored.window_sums(_feed(spark, feed, rows), out, at, ["id"], "ts", "v", 10, delay=2)
        return sorted(map(tuple, got.collect()))
    assert released([("a", 1, 1.0, 1), ("a", 9, None, 2), ("a", 11, 5.0, 3)]) == []
    assert released([("a", 12, 1.0, 4)]) == [("a", 0, 10, 2, 1.0)]
    assert released([("a", 3, 2.5, 5), ("b", -1, None, 6)]) == [("a", 0, 10, 3, 3.5), ("b", -10, 0, 1, None)]


def test_late_rows_are_kept_apart_and_merged(spark, tmp_path):
    feed, out, at = (str(tmp_path / x) for x in ("feed", "out", "checkpoint"))

    def run(rows):
        windows, late = stored.sums_and_late_rows(_feed(spark, feed, rows), out, at, ["id"], "seq", "ts", "v", 15, 2, 1)
        merged = stored.merge_late_rows(windows, late, ["id"], "ts", "v", 15)
        return sorted(r["seq"] for r in late.collect()), sorted(map(tuple, merged.collect()))
    # The window [0, 15) takes rows until the highest time before them is 18.
    assert run([("a", 1, 1.0, 1), ("a", 17, 2.0, 2), ("a", 2, 4.0, 3)]) == (
        [], [("a", 0, 15, 2, 5.0, 0, 2, 5.0), ("a", 15, 30, 1, 2.0, 0, 1, 2.0)])
    assert run([("a", 18, 1.0, 4), ("a", 3, 8.0, 5), ("b", 4, None, 6)]) == (
        [5, 6], [("a", 0, 15, 2, 5.0, 1, 3, 13.0), ("a", 15, 30, 2, 3.0, 0, 2, 3.0), ("b", 0, 15, 0, None, 1, 1, None)])
    # After a restart, the highest time of earlier runs still counts.
    assert run([("a", 5, 1.0, 7)])[0] == [5, 6, 7]


def test_word_count_survives_a_failure_inside_a_batch(spark, tmp_path, monkeypatch):
    feed, out, at = (str(tmp_path / x) for x in ("feed", "out", "checkpoint"))

    def count(lines):
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").parquet(feed)
        return lambda: sorted(map(tuple, jobs.resumable_word_count(
            spark.readStream.schema("line string").parquet(feed), out, at).collect()))
    assert count(["a b", "a"])() == [("a", 2), ("b", 1)]
    write = steps.StepTable.write

    def fail(table, rows, batch_id):
        write(table, rows, batch_id)
        if batch_id == 1:
            raise OSError("made up: the job dies after writing, before its batch is committed")
    again = count(["b c"])
    with monkeypatch.context() as m:
        m.setattr(steps.StepTable, "write", fail)
        with pytest.raises(Exception, match="made up"):
            again()
    assert again() == [("a", 2), ("b", 2), ("c", 1)]
    assert count(["c"])() == [("a", 2), ("b", 2), ("c", 2)]


def test_a_word_count_batch_costs_no_more_than_its_own_words(spark, tmp_path):
    feed, out, at = (str(tmp_path / x) for x in ("feed", "out", "checkpoint"))
    with steps.settings(spark, {steps.PARTITIONS: 64}):
        for lines in (["a b", "c"], ["c d"]):
            spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").parquet(feed)
            counts = jobs.resumable_word_count(spark.readStream.schema("line string").parquet(feed), out, at)
        assert spark.conf.get(steps.PARTITIONS) == "64"
    assert sorted(map(tuple, counts.collect())) == [("a", 1), ("b", 1), ("c", 2), ("d", 1)]
    second = spark.read.parquet(out + "/batch=1").where("kind = 'count'")
    assert sorted((x["word"], x["cnt"]) for x in second.collect()) == [("c", 2), ("d", 1)]
    stores = [x for x in (tmp_path / "checkpoint" / "state" / "0").iterdir() if x.name.isdigit()]
    assert len(stores) <= spark.sparkContext.defaultParallelism
