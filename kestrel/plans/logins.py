"""Login-failure detection over the login log (``logins``: user_id, ip,
state, ts in seconds, seq). Each account's rows are ordered by event time,
then arrival; every row takes part, re-deliveries included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import patterns, scan
from ..operators.windows import assign_windows
from ..sources import read_feed

ORDER = ["ts", "seq"]
WITHIN = 2


def _logins(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "logins")


def login_fail_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Two adjacent failed logins of one account less than 2 s apart
    (overlapping matches all count)."""
    m = patterns.match_sequence(_logins(spark, base), ["user_id"], ORDER, "state",
                                ["fail", "fail"], "ts", WITHIN, ["seq", "ip"])
    return m.select("user_id", F.col("seq").alias("first_seq"),
                    F.col("next1_seq").alias("second_seq"), F.col("ts").alias("first_ts"),
                    F.col("next1_ts").alias("second_ts"), F.col("next1_ip").alias("ip"))


def login_fail_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins whose two-failure partial match ran out of time (no next
    row, or the next row 2 s or more later). Matches are the other output,
    :func:`login_fail_pairs`."""
    t = patterns.match_timeouts(_logins(spark, base), ["user_id"], ORDER, "state", "fail",
                                "fail", "ts", WITHIN)
    return t.select("user_id", "seq", "ts", "ip")


def login_fail_pairs_relaxed(spark: SparkSession, base: str) -> DataFrame:
    """Two failed logins of one account less than 2 s apart; successes in
    between are allowed."""
    lg = _logins(spark, base)
    m = patterns.relaxed_pairs(lg, ["user_id"], ORDER, F.col("state") == "fail", "ts", WITHIN,
                               ["seq", "ip"])
    return m.select("user_id", F.col("seq").alias("first_seq"),
                    F.col("next1_seq").alias("second_seq"), F.col("ts").alias("first_ts"),
                    F.col("next1_ts").alias("second_ts"), F.col("next1_ip").alias("ip"))


def login_fail_fail_success(spark: SparkSession, base: str) -> DataFrame:
    """Fail, fail, then success, strictly consecutive per account, spanning
    under 2 s."""
    m = patterns.match_sequence(_logins(spark, base), ["user_id"], ORDER, "state",
                                ["fail", "fail", "success"], "ts", WITHIN, ["seq", "ip"])
    return m.select("user_id", F.col("seq").alias("first_seq"),
                    F.col("next1_seq").alias("second_seq"), F.col("next2_seq").alias("third_seq"),
                    F.col("ts").alias("first_ts"), F.col("next2_ts").alias("third_ts"),
                    F.col("next2_ip").alias("ip"))


def login_fail_pairs_any_user(spark: SparkSession, base: str) -> DataFrame:
    """Two adjacent failed logins less than 2 s apart in the whole stream,
    regardless of account. Keyless: the stream is cut into time ranges and
    the pair across a range edge is found from the next range's first row."""
    m = patterns.match_sequence(_logins(spark, base), [], ORDER, "state", ["fail", "fail"],
                                "ts", WITHIN, ["seq", "user_id"])
    return m.select(F.col("seq").alias("first_seq"), F.col("next1_seq").alias("second_seq"),
                    F.col("user_id").alias("first_user"),
                    F.col("next1_user_id").alias("second_user"),
                    F.col("ts").alias("first_ts"), F.col("next1_ts").alias("second_ts"))


def login_fail_counts_by_ip(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins per client address and UTC hour, with distinct accounts tried."""
    f = _logins(spark, base).where(F.col("state") == "fail").select("ip", "user_id", "ts")
    return (assign_windows(f, "ts", 3600).groupBy("ip", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("fails"), F.countDistinct("user_id").alias("accounts")))


def login_fail_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of failed logins per account: maximal runs of adjacent failures
    (account order: ts, then seq) each less than 2 s after the previous one,
    with at least two failures. One row per burst: user_id, first_seq,
    last_seq, first_ts, last_ts, fails. A brute-force attack shows as long
    bursts; the pairs alert reports each adjacent pair inside them."""
    lg = _logins(spark, base).select("user_id", "seq", "ts", "state")
    b = scan.plan_buckets(lg, "ts")
    x = scan.neighbours(lg, ["user_id"], ORDER, ["state", "ts"], lags=1, buckets=b)
    joined = ((F.col("state") == "fail") & (F.col("prev1_state") == "fail")
              & (F.col("ts") - F.col("prev1_ts") < WITHIN))
    x = x.withColumn("_start", ~F.coalesce(joined, F.lit(False)))
    x = scan.running(x, ["user_id"], ORDER, {"_burst": ("count", F.when(F.col("_start"), 1))},
                     buckets=b)
    g = (x.where(F.col("state") == "fail").groupBy("user_id", "_burst")
         .agg(F.count(F.lit(1)).alias("fails"),
              F.min(F.struct("ts", "seq")).alias("_f"), F.max(F.struct("ts", "seq")).alias("_l")))
    return g.where(F.col("fails") >= 2).select(
        "user_id", F.col("_f.seq").alias("first_seq"), F.col("_l.seq").alias("last_seq"),
        F.col("_f.ts").alias("first_ts"), F.col("_l.ts").alias("last_ts"), "fails")
