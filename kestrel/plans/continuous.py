"""Continuous jobs: each reads a feed as a stream, keeps its place and results in the shared
work folder, and returns what stands once all input has been read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import parse_reading
from ..session import work_path
from ..sources import stream_feed
from ..operators.joins import tagged_union
from ..streaming import stateful, stored, watches
from ..streaming.steps import run


def water_stream_tumble_sum(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, row count and summed level in 5 s event-time windows. Late rows correct
    windows however old they are."""
    path = work_path(spark, "water_windows", fresh=True)
    sums = stored.window_sums(stream_feed(spark, base, "water_levels"), path + "/windows", path + "/checkpoint",
                              ["id"], "ts", "vc", 5000)
    return sums.withColumnRenamed("total", "sum_vc")


def sensor_topic_minute_sums(spark: SparkSession, base: str) -> DataFrame:
    """Raw CSV messages as typed readings, summed per sensor and event-time minute. Messages
    that do not parse go to a quarantine folder with their number and text."""
    path = work_path(spark, "topic_minutes", fresh=True)
    messages = stream_feed(spark, base, "sensor_lines").select("line_no", "line", parse_reading("line").alias("p"))
    run(messages.where("NOT p.valid").select("line_no", "line").writeStream.format("parquet")
        .option("path", path + "/quarantine").option("checkpointLocation", path + "/quarantine-checkpoint"))
    readings = messages.where("p.valid").select("p.id", "p.ts_ms", "p.temperature")
    sums = stored.window_sums(readings, path + "/windows", path + "/checkpoint", ["id"], "ts_ms", "temperature", 60_000)
    return sums.withColumnRenamed("total", "sum_temperature")


def temperature_windows_repaired(spark: SparkSession, base: str) -> DataFrame:
    """Fast and exact sums in 15 s windows: the stream counts what comes in time (2 s delay, 1 s
    allowed lateness) and sets late rows aside; a batch repair merges the two."""
    path = work_path(spark, "temperature_windows", fresh=True)
    windows, late = stored.sums_and_late_rows(
        stream_feed(spark, base, "temperatures"), path + "/windows", path + "/checkpoint",
        ["id"], "seq", "ts", "temperature", 15, delay=2, allowed=1)
    return stored.merge_late_rows(windows, late, ["id"], "ts", "temperature", 15).withColumnsRenamed(
        {"stream_total": "stream_sum", "total": "sum_temperature"})


def login_stream_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Repeated failures of an account, single failures that timed out, and logins that came too
    late to judge. Each kind has its own folder below the job's."""
    return watches.watch_logins(stream_feed(spark, base, "logins"), work_path(spark, "login_alerts", fresh=True))


def order_receipt_stream_audit(spark: SparkSession, base: str) -> DataFrame:
    """Payments paired with provider receipts as both arrive, and every one that stays alone.
    Pairs and lone rows have folders of their own below the job's."""
    payments = stream_feed(spark, base, "order_events").where("event_type = 'pay'")
    return watches.audit_payments(payments, stream_feed(spark, base, "receipts"),
                                  work_path(spark, "payment_audit", fresh=True)).drop("kind")


def hot_items_stream_top3(spark: SparkSession, base: str) -> DataFrame:
    """The three most viewed items per 30 s window sliding by 10 s, kept current as late views arrive."""
    board, _ = watches.hot_item_board(stream_feed(spark, base, "user_behavior"), work_path(spark, "hot_items", fresh=True))
    return board


def temperature_stream_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every temperature reading, labelled '1' if the operator switch stood at '1' at its time, else 'other'."""
    rows = watches.label_readings(stream_feed(spark, base, "temperatures"), stream_feed(spark, base, "control_flags"),
                                  work_path(spark, "temperature_labels", fresh=True))
    return rows.select("seq", "id", "ts", "temperature",
                       F.when(F.col("flag") == "1", "1").otherwise("other").alias("label"))


def water_stream_rise_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Sensors whose level hasn't fallen for 5 s after a rise, also while they are silent."""
    return stateful.rise_alerts(stream_feed(spark, base, "water_levels"), work_path(spark, "rise_alerts", fresh=True))


def shopper_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Visits of each shopper, split by half an hour of inactivity, with what they viewed and bought."""
    return stateful.sessions(stream_feed(spark, base, "user_behavior"), work_path(spark, "sessions", fresh=True))


def pay_receipt_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Changes of the payments matched with receipts: lone rows appear at once and are withdrawn
    when their partner arrives."""
    payments = stream_feed(spark, base, "order_events").where("event_type = 'pay'")
    return stateful.outer_join_changes(tagged_union(payments, stream_feed(spark, base, "receipts")),
                                       work_path(spark, "payment_changes", fresh=True))


def water_stream_rolling_sums(spark: SparkSession, base: str) -> DataFrame:
    """With every water-level reading, the sensor's total so far and its sums over recent rows and seconds."""
    sums, _ = watches.rolling_sums(stream_feed(spark, base, "water_levels"), work_path(spark, "rolling_sums", fresh=True))
    return sums.withColumnRenamed("last_span", "last_5s")
