"""Range-split scans equal plain window functions, whatever the range size
and cutting mode, including null keys, repeated order values and keyless
scans."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators import scan


@pytest.fixture()
def rows_df(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None, "hot", "hot", "hot"]), i * 3 + rnd.randint(0, 2),
             rnd.choice([None, 1.0, -2.5, 4.0])) for i in range(400)]
    return spark.createDataFrame(rows, "k string, o long, v double")


@pytest.mark.parametrize("mode,size", [("quantile", "13"), ("width", "29"), ("quantile", "1000")])
def test_running_and_neighbours_equal_windows(spark, rows_df, mode, size):
    spark.conf.set(scan.ROWS_PER_BUCKET_CONF, size)
    spark.conf.set(scan.RANGES_CONF, mode)
    try:
        got = scan.running(rows_df, ["k"], ["o"], {"s": ("sum", F.col("v")),
                                                   "m": ("max", F.col("v")),
                                                   "n": ("count", F.lit(1))})
        got = scan.neighbours(got, ["k"], ["o"], ["v"], lags=2, leads=1)
        w = Window.partitionBy("k").orderBy("o")
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        exp = rows_df.select("k", "o", F.sum("v").over(run).alias("s"),
                             F.max("v").over(run).alias("m"), F.count(F.lit(1)).over(run).alias("n"),
                             F.lag("v", 1).over(w).alias("prev1_v"),
                             F.lag("v", 2).over(w).alias("prev2_v"),
                             F.lead("v", 1).over(w).alias("next1_v"))
        cols = ["k", "o", "s", "m", "n", "prev1_v", "prev2_v", "next1_v"]
        norm = lambda df: sorted((tuple(r) for r in df.select(*cols).collect()), key=str)
        assert norm(got) == norm(exp)

        before = scan.prefix_max_before(rows_df, "o", "v", "pm")
        expb = rows_df.select("o", F.max("v").over(
            Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)).alias("pm"))
        assert sorted(tuple(r) for r in before.select("o", "pm").collect()) == \
            sorted(tuple(r) for r in expb.collect())
    finally:
        spark.conf.unset(scan.ROWS_PER_BUCKET_CONF)
        spark.conf.unset(scan.RANGES_CONF)


def test_split_by_size_keeps_ordinary_keys_whole(spark):
    rows = spark.createDataFrame([("hot" if i % 3 == 0 else None if i % 97 == 0 else f"k{i // 2}", i, i % 7) for i in range(1000)],
                                 "k string, o long, v long")
    spark.conf.set(scan.ROWS_PER_BUCKET_CONF, "100")
    try:
        (rest, whole), (hot, ranges) = scan.split_by_size(rows, ["k"], "o")
        assert whole is scan.ONE_RANGE and ranges.count > 1
        assert "hot" in {r.k for r in hot.collect()} and hot.count() < 500
        assert sorted(r.o for r in rest.unionByName(hot).collect()) == list(range(1000))
        assert not {r.k for r in rest.collect()} & {r.k for r in hot.collect()}
        got = [scan.neighbours(scan.running(x, ["k"], ["o"], {"s": ("sum", F.col("v"))}, buckets=b), ["k"], ["o"], ["v"], 2, 1, buckets=b)
               for x, b in ((rest, whole), (hot, ranges))]
    finally:
        spark.conf.unset(scan.ROWS_PER_BUCKET_CONF)
    w = Window.partitionBy("k").orderBy("o")
    expected = rows.select("k", "o", "v", F.sum("v").over(w).alias("s"), F.lag("v").over(w).alias("prev1_v"),
                           F.lag("v", 2).over(w).alias("prev2_v"), F.lead("v").over(w).alias("next1_v"))
    assert sorted(map(tuple, got[0].unionByName(got[1]).collect()), key=lambda r: r[1]) == sorted(map(tuple, expected.collect()), key=lambda r: r[1])
