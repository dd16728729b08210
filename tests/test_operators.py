"""Generic operators on small built rows: change streams, table functions,
stream-stream interval joins."""

from pyspark.sql import functions as F

from kestrel.operators import aggregates, udf
from kestrel.streaming.joins import interval_join_stream


def test_retract_stream_count_and_max(spark, small_buckets):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 3.0), ("b", 3, 1.0), ("a", 4, 9.0)],
                               "k string, seq long, v double")
    cnt = sorted(tuple(r) for r in aggregates.retract_stream(df, ["k"], "seq", "count",
                                                             F.lit(1), "cnt").collect())
    assert cnt == [("a", 1, "+", 1), ("a", 2, "+", 2), ("a", 2, "-", 1), ("a", 4, "+", 3),
                   ("a", 4, "-", 2), ("b", 3, "+", 1)]
    mx = sorted(tuple(r) for r in aggregates.retract_stream(df, ["k"], "seq", "max",
                                                            F.col("v")).collect())
    assert ("a", 2, "-", 5.0) in mx and ("a", 2, "+", 5.0) in mx and ("a", 4, "+", 9.0) in mx


def test_redistribute_keeps_rows_and_gathers_keys(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    by_key = aggregates.redistribute(df, "key", 4, ["k"]).withColumn("p", F.spark_partition_id())
    assert by_key.count() == 100
    assert by_key.groupBy("k").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
    even = aggregates.redistribute(df, "random", 4).groupBy(F.spark_partition_id().alias("p")).count()
    sizes = [r["count"] for r in even.collect()]
    # Every task deals its rows in turn, so sizes differ by one for each input partition at most.
    assert len(sizes) == 4 and sum(sizes) == 100 and max(sizes) - min(sizes) <= df.rdd.getNumPartitions()


def test_split_table_function_in_sql(spark):
    udf.register_split_udtf(spark)
    spark.createDataFrame([("sensor_1",), ("a__b_",), (None,)], "id string") \
        .createOrReplaceTempView("ids_for_udtf")
    got = sorted(tuple(r) for r in spark.sql(
        "SELECT t.id, s.pos, s.word, s.length FROM ids_for_udtf t, "
        "LATERAL split_pieces(t.id, '_') s").collect())
    assert got == [("a__b_", 0, "a", 1), ("a__b_", 1, "b", 1), ("sensor_1", 0, "sensor", 6),
                   ("sensor_1", 1, "1", 1)]


def test_interval_join_stream_equals_batch(spark, tmp_path):
    pays = [("t1", 1, 100), ("t2", 2, 200), ("t1", 3, 300)]
    recs = [("t1", "card", 105), ("t2", "card", 260), ("t1", "bank", 295)]
    pdir, rdir = tmp_path / "p", tmp_path / "r"
    spark.createDataFrame(pays, "tx_id string, order_id long, ts long").write.parquet(str(pdir))
    spark.createDataFrame(recs, "tx_id string, pay_channel string, ts long").write.parquet(str(rdir))
    ps = spark.readStream.schema("tx_id string, order_id long, ts long").parquet(str(pdir))
    rs = spark.readStream.schema("tx_id string, pay_channel string, ts long").parquet(str(rdir))
    j = interval_join_stream(ps, rs, "tx_id", "ts", "ts", -10, 10, 5)
    q = (j.select(F.col("l.order_id"), F.col("r.pay_channel")).writeStream.format("memory")
         .queryName("ij_out").option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.table("ij_out").collect())
    assert got == [(1, "card"), (3, "bank")]


def test_asof_label_takes_the_last_control_value(spark, small_buckets):
    from kestrel.operators import joins
    rows = spark.createDataFrame([(1, 5), (2, 10), (3, 11), (4, 30), (5, 2)], "seq long, ts long")
    ctl = spark.createDataFrame([(10, "1"), (20, "1 "), (25, "off")], "ts long, flag string")
    got = joins.asof_label(rows, ctl, "ts", "ts", "flag", "f").select("seq", "f").collect()
    assert sorted(map(tuple, got)) == [(1, None), (2, "1"), (3, "1"), (4, "off"), (5, None)]


def test_csv_scan_fails_or_keeps_malformed_lines(spark, tmp_path):
    import pytest as _pytest
    from pyspark.sql import types as T

    from kestrel.sources import scan_csv
    p = tmp_path / "in.csv"
    # Made-up readings with one malformed number.
    p.write_text("s1,1,2.5\ns2,x,3.0\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                           T.StructField("v", T.DoubleType())])
    kept = scan_csv(spark, str(p), schema, on_error="keep").collect()
    assert sorted((r.id, r.ts, r._corrupt is not None) for r in kept) == [
        ("s1", 1, False), ("s2", None, True)]
    with _pytest.raises(Exception):
        scan_csv(spark, str(p), schema, on_error="fail").collect()


def test_outputs_written_one_folder_per_tag(spark, tmp_path):
    from kestrel.operators.transforms import split_outputs
    from kestrel.sinks.files import write_outputs
    df = spark.createDataFrame([(1, 31.0), (2, 5.0)], "seq long, t double")
    tagged = split_outputs(df, {"high": F.col("t") > 30})
    write_outputs(tagged, str(tmp_path / "out"))
    high = spark.read.parquet(str(tmp_path / "out" / "tag=high")).collect()
    main = spark.read.parquet(str(tmp_path / "out" / "tag=main")).collect()
    assert [r.seq for r in high] == [1] and [r.seq for r in main] == [2]


def test_reconcile_stream_equals_batch(spark, tmp_path):
    from kestrel.operators.joins import reconcile
    from kestrel.sources.schemas import ORDER_EVENTS, RECEIPTS
    from kestrel.streaming.joins import reconcile_stream
    # Made-up payments and receipts; the second file of each feed arrives later.
    pays1 = [(1, "pay", "t1", 100, 1), (2, "pay", "t2", 200, 2), (3, "pay", "t2", 201, 4)]
    recs1 = [("t2", "card", 199, 3), ("t3", "bank", 300, 5)]
    pays2 = [(4, "pay", "t1", 101, 7), (5, "pay", "t3", 301, 8)]
    recs2 = [("t1", "card", 102, 6), ("t1", "card", 103, 9), ("t2", "wallet", 205, 10)]
    pd_, rd = tmp_path / "p", tmp_path / "r"
    spark.createDataFrame(pays1, ORDER_EVENTS).write.parquet(str(pd_ / "1"))
    spark.createDataFrame(recs1, RECEIPTS).write.parquet(str(rd / "1"))
    ps = spark.readStream.schema(ORDER_EVENTS).parquet(str(pd_ / "*")).where("event_type = 'pay'")
    rs = spark.readStream.schema(RECEIPTS).parquet(str(rd / "*"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")

    def run_once():
        # The state (pending rows) survives the restart through the checkpoint.
        q = (reconcile_stream(ps, rs).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ck).outputMode("append")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run_once()
    spark.createDataFrame(pays2, ORDER_EVENTS).write.parquet(str(pd_ / "2"))
    spark.createDataFrame(recs2, RECEIPTS).write.parquet(str(rd / "2"))
    run_once()
    streamed = [tuple(r) for r in spark.read.parquet(out).select(
        "tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel", "pay_seq",
        "receipt_seq").collect()]
    allp = spark.createDataFrame(pays1 + pays2, ORDER_EVENTS).where("event_type = 'pay'")
    allr = spark.createDataFrame(recs1 + recs2, RECEIPTS)
    batch = sorted(tuple(r) for r in reconcile(allp, allr).collect())
    assert sorted(streamed) == batch


def test_sql_jobs_leave_no_view_behind(spark, feeds):
    from kestrel.plans import JOBS
    base = feeds(water_levels=[("s1", 10, 1.0, 1, 1), ("s1", 20, 2.0, 2, 2)])
    assert [tuple(r) for r in JOBS["water_counts_by_sensor"](spark, base).collect()] == [("s1", 2)]
    assert [tuple(r) for r in JOBS["water_tumble_sql_minute"](spark, base).collect()] == [("s1", 0, 60000, 2, 3.0)]
    names = {t.name for t in spark.catalog.listTables()}
    assert not names & {"water_levels_feed", "water_levels_et"}
