"""Change-data jobs over a database change log (``customer_changes``: an
envelope of pos, op, ts_ms, source {db, tbl}, before and after images)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scan
from ..session import stage
from ..sources import read_feed
from ..sources.changelog import decode_changes, materialize


def cdc_changelog(spark: SparkSession, base: str, tables: list[str] | None = None) -> DataFrame:
    """Flat change rows of the chosen tables (default: customers): the
    snapshot, then every change, each record once."""
    log = read_feed(spark, base, "customer_changes")
    return decode_changes(log, tables or ["customers"]).select(
        "pos", "op", "ts_ms", "tbl", "id", "name", "phone_num", "is_delete")


def cdc_materialize_customers(spark: SparkSession, base: str) -> DataFrame:
    """Current contents of the customers table under the snapshot, inserts,
    updates and deletes, as computed by :func:`materialize`."""
    log = read_feed(spark, base, "customer_changes")
    changes = decode_changes(log, ["customers"])
    return materialize(changes, ["id"], "pos", ["name", "phone_num"]).select(
        "id", "name", "phone_num")


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each customer with the time it was valid, written to the shared work
    folder. A record that changes neither name nor phone number opens no version, so the
    version before it stays open; a delete closes it."""
    feed = read_feed(spark, base, "customer_changes")
    log = decode_changes(feed, ["customers"]).where("id IS NOT NULL")
    # Enough to see which customers have very many records, without a shuffle of the log.
    ids = feed.where("source.tbl = 'customers'").select("pos", F.coalesce("after.id", "before.id").alias("id"))
    turns = reduce(DataFrame.unionByName, [_turns(rows, b) for rows, b in scan.split_by_size(log, ["id"], "pos", ids)])
    return stage(turns.where(~F.col("is_delete")).select(
        "id", "name", "phone_num", F.col("pos").alias("from_pos"), F.col("ts_ms").alias("valid_from"),
        F.col("next1_ts_ms").alias("valid_to"), F.col("next1_pos").isNull().alias("is_current")), "customer-history")


def _turns(log: DataFrame, b: scan.Buckets) -> DataFrame:
    """The records that open or close a version, each with the next of its customer."""
    log = scan.neighbours(log, ["id"], ["pos"], ["name", "phone_num", "is_delete"], lags=1, buckets=b)
    closed = F.coalesce(F.col("prev1_is_delete"), F.lit(True))  # before this record, no version is open
    same = F.col("name").eqNullSafe(F.col("prev1_name")) & F.col("phone_num").eqNullSafe(F.col("prev1_phone_num"))
    turns = log.where(F.when(F.col("is_delete"), ~closed).otherwise(closed | ~same))
    return scan.neighbours(turns, ["id"], ["pos"], ["pos", "ts_ms"], leads=1, buckets=b)


def cdc_apply_to_table(spark: SparkSession, base: str, url: str | None = None,
                       table: str = "customers") -> DataFrame:
    """Keep a relational copy of the customers table: the decoded change log
    is merged into a keyed table (upsert, delete), idempotently; returns the
    table. ``url`` defaults to an embedded database in the work folder."""
    from ..session import local_path, work_path
    from ..sinks import jdbc
    url = url or jdbc.derby_url(local_path(work_path(spark, "cdc_table", fresh=True)) + "/db")
    changes = decode_changes(read_feed(spark, base, "customer_changes"), ["customers"])
    jdbc.apply_changes(changes, url, table, ["id"], "pos", ["name", "phone_num"])
    return jdbc.read_table(spark, url, table).select("id", "name", "phone_num")
