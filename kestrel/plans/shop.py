"""Jobs over the shop feeds: clickstream, ad clicks and the marketing funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from ..functions.columns import strip
from ..operators import lateness, scan, topn
from ..operators.fold import keyed_fold
from ..operators.windows import assign_windows
from ..session import shuffle_partitions
from ..sources import read_feed

HOUR = 3600


def _page_views(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    ub = read_feed(spark, base, "user_behavior")
    return ub.where(F.col("behavior") == "pv").select(*cols)


def hot_items_top3(spark: SparkSession, base: str) -> DataFrame:
    """The three most viewed items in every 30 s window sliding by 10 s.

    Each page view is expanded into its three windows before the partial
    aggregate, so a single shuffle by (window, item) carries per-task counts
    and the viral item is pre-combined on the map side. The ranking is a
    per-window top 3 (WindowGroupLimit), partitioned by window start."""
    pv = _page_views(spark, base, "item_id", "ts")
    counts = (assign_windows(pv, "ts", 30, 10).groupBy("window_start", "item_id")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .withColumn("window_end", F.col("window_start") + F.lit(30)))
    ranked = topn.top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("item_id")], 3)
    return ranked.select("window_start", "window_end", "item_id", "cnt",
                         F.col("rk").cast("int").alias("rk"))


def _marked_page_views(spark: SparkSession, base: str) -> DataFrame:
    ub = read_feed(spark, base, "user_behavior").select("item_id", "behavior", "ts", "seq")
    return lateness.with_high_mark(ub, "seq", "ts").where(F.col("behavior") == "pv")


def hot_items_top3_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Hot items per 30 s / 10 s window under a 2 s watermark delay and 2 s
    allowed lateness: ranking on time (revision 0), then re-ranked after each
    accepted-late page view (revision 1, 2, ...).

    A late view raises one item's count by one, and counts never fall, so
    the top 3 after a revision is the top 3 of the previous top 3 plus that
    item with its new count. Each late row's new count is the on-time count
    plus a running count of the item's late rows; a small fold per window
    then carries three items from revision to revision."""
    cls = lateness.classify(_marked_page_views(spark, base), "ts", 30, 10, 2, 2)
    wk = ["window_start", "window_end"]
    base_counts, late = lateness.split_on_time_and_late(
        cls, [*wk, "item_id"], "seq", [F.count(F.lit(1)).alias("cnt")], "hot_item_revisions")
    top0 = topn.top_n(base_counts, ["window_start"], [F.col("cnt").desc(), F.col("item_id")], 3)
    rev0 = top0.select(*wk, F.lit(0).alias("revision"), F.col("rk").cast("int").alias("rk"),
                       "item_id", "cnt")

    late = late.select(*wk, "item_id", "seq", F.col("_late.u").alias("_u"))
    b = scan.plan_buckets(late, "seq")
    late = scan.row_index(late, wk, ["seq", "_u"], "revision", buckets=b)
    late = scan.row_index(late, [*wk, "item_id"], ["seq", "_u"], "_nth", buckets=b)
    late = (late.join(base_counts.withColumnRenamed("cnt", "_base"), [*wk, "item_id"], "left")
            .select(*wk, F.col("revision").cast("long"), "item_id",
                    (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_nth")).alias("cnt")))
    # Revision-0 leaders seed each window's fold (only windows with late rows).
    seeds = (top0.join(late.select(*wk).distinct(), wk, "left_semi")
             .select(*wk, F.lit(0).cast("long").alias("revision"), "item_id", "cnt"))
    events = seeds.unionByName(late)
    schema = T.StructType([T.StructField("window_start", T.LongType()),
                           T.StructField("window_end", T.LongType()),
                           T.StructField("revision", T.IntegerType()),
                           T.StructField("rk", T.IntegerType()),
                           T.StructField("item_id", T.LongType()),
                           T.StructField("cnt", T.LongType())])

    def step(key, rows):
        top = []
        for r in rows:
            item, cnt = r["item_id"], r["cnt"]
            top = [e for e in top if e[1] != item] + [(-cnt, item)]
            top = sorted(top)[:3]
            if r["revision"] > 0:
                for rk, (neg, it) in enumerate(top, start=1):
                    yield {"window_start": key[0], "window_end": key[1],
                           "revision": r["revision"], "rk": rk, "item_id": it, "cnt": -neg}

    later = keyed_fold(events, wk, ["revision"], step, schema)
    return rev0.unionByName(later)


def hot_items_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Late-row output of the hot-item ranking: page views dropped for all
    three of their windows."""
    return lateness.late_rows(_marked_page_views(spark, base), "ts", 30, 10, 2, 2).select(
        "seq", "item_id", "ts")


def page_views_running(spark: SparkSession, base: str) -> DataFrame:
    """After every page view (arrival order), the number of page views so far.

    A keyless running count: :func:`scan.running` splits arrival order into
    ranges, counts within each, and adds the counts of earlier ranges."""
    pv = _page_views(spark, base, "seq")
    return scan.running(pv, [], ["seq"], {"pv_count": ("count", F.lit(1))},
                        peers=True).select(
        "seq", "pv_count")


def page_views_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Page views per UTC hour of event time."""
    pv = _page_views(spark, base, "ts")
    return (assign_windows(pv, "ts", HOUR).groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("pv")))


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users with at least one page view."""
    pv = _page_views(spark, base, "user_id")
    return pv.agg(F.countDistinct("user_id").alias("uv"))


def unique_visitors_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct viewers per UTC hour. The distinct aggregate first
    removes duplicate (hour, user) pairs within each task, so a crawler-like
    user costs one row per task and hour."""
    pv = _page_views(spark, base, "user_id", "ts")
    return (assign_windows(pv, "ts", HOUR).groupBy("window_start", "window_end")
            .agg(F.countDistinct("user_id").alias("uv")))


def unique_visitors_hourly_approx(spark: SparkSession, base: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers per hour with a HyperLogLog++ sketch of
    fixed size per hour (relative standard deviation ``rsd``)."""
    pv = _page_views(spark, base, "user_id", "ts")
    return (assign_windows(pv, "ts", HOUR).groupBy("window_start", "window_end")
            .agg(F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1))
                 .cast("long").alias("uv_est")))


def channel_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Marketing events per (channel, behaviour) and per behaviour, in one
    pass with grouping sets. ``grouping(channel)`` tells a total apart from
    the group of events whose channel is null."""
    me = read_feed(spark, base, "marketing_events").select("channel", "behavior")
    g = me.groupingSets([["channel", "behavior"], ["behavior"]], "channel", "behavior").agg(
        F.count(F.lit(1)).alias("cnt"), F.grouping("channel").alias("_gc"))
    return g.select(F.when(F.col("_gc") == 0, F.lit("channel")).otherwise(F.lit("total"))
                    .alias("level"), "channel", "behavior", "cnt")


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per (province, ad), province taken exactly as stored."""
    ac = read_feed(spark, base, "ad_clicks")
    return ac.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("cnt"))


def ad_clicks_province_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, distinct ads and distinct users per trimmed province and UTC hour."""
    ac = read_feed(spark, base, "ad_clicks").select(
        strip("province").alias("province"), "ad_id", "user_id", "ts")
    return (assign_windows(ac, "ts", HOUR)
            .groupBy("province", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("ad_id").alias("ads"),
                 F.countDistinct("user_id").alias("users")))


def partition_skew_profile(spark: SparkSession, base: str, partitions: int = 0,
                           key: str = "item_id") -> DataFrame:
    """Rows each parallel partition would handle when the clickstream is
    hash-partitioned by ``key`` into ``partitions`` tasks (default: the
    session's shuffle partitions), with each partition's share and its ratio
    to the mean; partitions that get no rows are listed too. Uses the same
    Murmur3 hash as Spark's hash partitioning, so no shuffle is needed to
    measure it."""
    n = partitions or shuffle_partitions(spark)
    ub = read_feed(spark, base, "user_behavior").select(key)
    counts = (ub.groupBy(F.pmod(F.hash(key), F.lit(n)).alias("partition"))
              .agg(F.count(F.lit(1)).alias("rows")))
    counts = (spark.range(n).select(F.col("id").cast("int").alias("partition"))
              .join(counts, "partition", "left").fillna(0, "rows"))
    w = Window.partitionBy()  # over at most n rows
    total = F.sum("rows").over(w)
    return counts.select(
        "partition", "rows",
        (F.col("rows") / total).alias("share"),
        (F.col("rows") / (total / F.lit(n))).alias("vs_mean"))


# ---- conversion -----------------------------------------------------------------

def ad_purchase_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Purchases credited to the ad that the shopper clicked last before them (the smallest ad
    of several in one second), with each ad's clicks and buyers. Purchases without an earlier
    click are in the row without an ad."""
    ads = read_feed(spark, base, "ad_clicks")
    # One row per shopper and second on either side; of the ads, ~ad_id is largest for the smallest.
    clicks = ads.groupBy("user_id", "ts").agg(F.max(F.bitwise_not("ad_id")).alias("_ad")).withColumn("_n", F.lit(0))
    buys = (read_feed(spark, base, "user_behavior").where(F.col("behavior") == "buy").groupBy("user_id", "ts")
            .agg(F.count(F.lit(1)).alias("_n")).withColumn("_ad", F.lit(None).cast("long")))
    last = scan.running(clicks.unionByName(buys), ["user_id"], ["ts", "_n"], {
        "_last": ("max", F.when(F.col("_ad").isNotNull(), F.struct("ts", "_ad")))})
    credited = (last.where("_n > 0").groupBy(F.bitwise_not("_last._ad").alias("ad_id"), "user_id")
                .agg(F.sum("_n").alias("purchases"))
                .groupBy("ad_id").agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers")))
    counts = ads.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.unionByName(credited, allowMissingColumns=True).groupBy("ad_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("clicks", "purchases", "buyers")])


def item_conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per item, how many shoppers viewed it, and how many of them put it in the cart and bought
    it at or after their first view."""
    def when(behavior: str) -> Column:
        return F.when(F.col("behavior") == behavior, F.col("ts"))
    steps = read_feed(spark, base, "user_behavior").groupBy("item_id", "user_id").agg(
        F.min(when("pv")).alias("viewed"), F.max(when("cart")).alias("carted"), F.max(when("buy")).alias("bought"))
    return (steps.where("viewed IS NOT NULL").groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"),
                 F.count_if(F.col("bought") >= F.col("viewed")).alias("bought"))
            .withColumn("conversion", F.col("bought") / F.col("viewers")))
