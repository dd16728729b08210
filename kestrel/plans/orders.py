"""Order payment jobs: payments (``order_events`` rows with event_type
'pay') matched to provider receipts (``receipts``) by transaction id, and
order timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins
from ..sources import read_feed

PAIR_COLS = ["tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel", "pay_seq", "receipt_seq"]


def payments(spark: SparkSession, base: str) -> DataFrame:
    """Payment rows; creates (empty tx_id) never join."""
    oe = read_feed(spark, base, "order_events")
    return oe.where(F.col("event_type") == "pay").select("order_id", "tx_id", "ts", "seq")


def receipts(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "receipts").select("tx_id", "pay_channel", "ts", "seq")


def _pay_side(spark, base):
    return payments(spark, base).select("tx_id", "order_id", F.col("ts").alias("pay_ts"),
                                        F.col("seq").alias("pay_seq"))


def _receipt_side(spark, base):
    return receipts(spark, base).select("tx_id", F.col("ts").alias("receipt_ts"), "pay_channel",
                                        F.col("seq").alias("receipt_seq"))


def pay_receipt_inner_join(spark: SparkSession, base: str) -> DataFrame:
    """Every (payment, receipt) pair with equal tx_id, no time bound."""
    return joins.equi_join(_pay_side(spark, base), _receipt_side(spark, base),
                           ["tx_id"], "inner").select(*PAIR_COLS)


def pay_receipt_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Payments left-joined to receipts: the final state after all retractions."""
    return joins.equi_join(_pay_side(spark, base), _receipt_side(spark, base),
                           ["tx_id"], "left").select(*PAIR_COLS)


def pay_receipt_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Payments fully outer-joined to receipts: the final state."""
    return joins.equi_join(_pay_side(spark, base), _receipt_side(spark, base),
                           ["tx_id"], "full").select(*PAIR_COLS)


def pay_receipt_join_ttl(spark: SparkSession, base: str, ttl: int = 10) -> DataFrame:
    """Equi-join whose join state is forgotten after ``ttl`` idle seconds.

    A row's state lives from its arrival until ``ttl`` seconds (event time)
    pass without a match, so a pair survives when the two rows' times are at
    most ``ttl`` apart: the deterministic form of idle-state expiry, which
    the streaming form enforces with watermarks on both sides."""
    p, r = _pay_side(spark, base), _receipt_side(spark, base)
    return joins.interval_join(p, r, ["tx_id"], "pay_ts", "receipt_ts", -ttl, ttl).select(
        p["tx_id"], "order_id", "pay_ts", "receipt_ts", "pay_channel", "pay_seq", "receipt_seq")


def order_receipt_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """All same-tx_id (payment, receipt) pairs with receipt time within
    10 s of the payment time, bounds inclusive."""
    p, r = _pay_side(spark, base), _receipt_side(spark, base)
    return joins.interval_join(p, r, ["tx_id"], "pay_ts", "receipt_ts", -10, 10).select(
        p["tx_id"], "order_id", "pay_ts", "receipt_ts", "pay_channel", "pay_seq", "receipt_seq")


def order_receipt_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Pair each payment with its receipt, whichever arrives first; one
    pending row per side and tx_id."""
    return joins.reconcile(payments(spark, base), receipts(spark, base))


def order_receipt_reconcile_timeout(spark: SparkSession, base: str) -> DataFrame:
    """Reconciliation where a pending row is dropped once the watermark (2 s
    delay, the slower of the two inputs) passes its time plus 10 s."""
    return joins.reconcile_with_timeout(payments(spark, base), receipts(spark, base), 2, 10)


PAY_WITHIN = 900


def order_pay_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Per order: 'paid' within 15 minutes of creation, 'timeout', or
    'pay_without_create'. Creation times are a partial aggregate per order;
    payments are joined to them (a skewed order is split by the skew join)
    and reduced to the earliest qualifying payment with another partial
    aggregate, so no order's rows are gathered in one task."""
    oe = read_feed(spark, base, "order_events").select("order_id", "event_type", "tx_id", "ts")
    creates = (oe.where(F.col("event_type") == "create").groupBy("order_id")
               .agg(F.min("ts").alias("create_ts")))
    pays = oe.where(F.col("event_type") == "pay").select("order_id", "ts", "tx_id")
    ok = (pays.join(creates, "order_id", "left")
          .where(F.col("create_ts").isNull() | (F.col("ts") >= F.col("create_ts")))
          .groupBy("order_id").agg(F.min(F.struct("ts", "tx_id")).alias("_p")))
    # Orders with a create, orders with a qualifying pay, or both.
    g = creates.join(ok, "order_id", "full")
    status = (F.when(F.col("create_ts").isNull(), F.lit("pay_without_create"))
              .when(F.col("_p").isNotNull() & (F.col("_p.ts") - F.col("create_ts") <= PAY_WITHIN),
                    F.lit("paid"))
              .otherwise(F.lit("timeout")))
    return g.select("order_id", status.alias("status"), "create_ts",
                    F.col("_p.ts").alias("pay_ts"), F.col("_p.tx_id").alias("tx_id"))


def order_receipt_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """Payments and receipts left without a partner by the reconciliation
    (the follow-up list for the payments team): side, tx_id, seq, ts. The
    pairs are written once to the work folder and both feeds are checked
    against them with anti joins."""
    from ..session import stage
    pays, recs = payments(spark, base), receipts(spark, base)
    pairs = stage(joins.reconcile(pays, recs).select("pay_seq", "receipt_seq"),
                  "reconcile-pairs")
    up = (pays.join(pairs.select(F.col("pay_seq").alias("seq")), "seq", "left_anti")
          .select(F.lit("payment").alias("side"), "tx_id", "seq", "ts"))
    ur = (recs.join(pairs.select(F.col("receipt_seq").alias("seq")), "seq", "left_anti")
          .select(F.lit("receipt").alias("side"), "tx_id", "seq", "ts"))
    return up.unionByName(ur)
