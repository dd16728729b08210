"""Stream-style joins in batch: equi, outer, interval, reconciliation and
as-of labelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import scan
from .fold import keyed_fold


def equi_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on``. The final state of a streaming outer join (every
    padded row withdrawn once a match arrives) equals the batch outer join.

    Inner and left joins of a skewed key are split by AQE's skew-join
    handling. A full join is built as the inner pairs plus each side's
    unmatched rows (two anti joins), since those joins can be split on a hot
    key while a full outer join cannot."""
    if how != "full":
        return left.join(right, on, how)
    pairs = left.join(right, on, "inner")
    only_left = left.join(right.select(*on), on, "left_anti")
    only_right = right.join(left.select(*on), on, "left_anti")
    return (pairs.unionByName(only_left, allowMissingColumns=True)
            .unionByName(only_right, allowMissingColumns=True))


def interval_join(left: DataFrame, right: DataFrame, on: list[str], left_ts: str,
                  right_ts: str, lower: int, upper: int) -> DataFrame:
    """All same-key pairs with ``left_ts + lower <= right_ts <= left_ts + upper``
    (bounds inclusive). Planned as an equi-join with a range condition."""
    cond = None
    for k in on:
        e = left[k] == right[k]
        cond = e if cond is None else cond & e
    cond = (cond & (right[right_ts] >= left[left_ts] + F.lit(lower))
            & (right[right_ts] <= left[left_ts] + F.lit(upper)))
    return left.join(right, cond, "inner")


_PAIR_FIELDS = [
    ("tx_id", T.StringType()), ("order_id", T.LongType()), ("pay_ts", T.LongType()),
    ("receipt_ts", T.LongType()), ("pay_channel", T.StringType()), ("pay_seq", T.LongType()),
    ("receipt_seq", T.LongType()),
]
PAIR_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _PAIR_FIELDS])


def tagged_union(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments (side 0) and receipts (side 1) in one frame, one arrival clock."""
    p = pays.select("tx_id", F.lit(0).alias("side"), "seq", "ts", "order_id",
                    F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.select("tx_id", F.lit(1).alias("side"), "seq", "ts",
                        F.lit(None).cast("long").alias("order_id"), "pay_channel")
    return p.unionByName(r)


def _pair(p: dict, r: dict) -> dict:
    return {"tx_id": p["tx_id"], "order_id": p["order_id"], "pay_ts": p["ts"],
            "receipt_ts": r["ts"], "pay_channel": r["pay_channel"], "pay_seq": p["seq"],
            "receipt_seq": r["seq"]}


def reconcile(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pair each payment with its receipt by ``tx_id``, whichever arrives
    first. Per tx_id each side holds at most one pending row; an arriving
    row meets the other side's pending row (a pair; both consumed) or
    replaces its own side's pending row.

    Solved with window functions instead of a per-row state machine. In
    arrival order a transaction's rows form runs of one side. The first row
    of run k pairs with the last row of run k-1 exactly when that row is
    still pending ("available"): a run of two or more rows always leaves its
    last row pending, a single-row run leaves it pending only if it did not
    itself pair. So availability restarts at every long run (and at the first
    run) and alternates along single-row runs: avail(k) = (k - r(k)) is even,
    r(k) being the last restart at or before k.

    Ordinary transactions take a single shuffle. Those with very many rows are
    solved apart, in ranges, so none of them ends up in a single task."""
    pairs = [_pairs(rows, b) for rows, b in scan.split_by_size(tagged_union(pays, receipts), ["tx_id"], "seq")]
    return reduce(DataFrame.unionByName, pairs)


def _pairs(u: DataFrame, b: scan.Buckets) -> DataFrame:
    """The pairs of :func:`reconcile` among the rows of :func:`tagged_union`, scanned in the ranges ``b``."""
    # Run boundaries and run numbers: previous row's side, then a running
    # count of run starts. One range plan serves both; whole transactions are
    # one range for every scan below.
    runs_b = scan.ONE_RANGE if b.count == 1 else None
    u = scan.neighbours(u, ["tx_id"], ["seq", "side"], ["side"], lags=1, prefix="_u_",
                        buckets=b)
    u = u.withColumn("_start", F.coalesce(F.col("_u_prev1_side") != F.col("side"), F.lit(True)))
    u = scan.running(u, ["tx_id"], ["seq", "side"],
                     {"_run": ("count", F.when(F.col("_start"), F.lit(1)))}, buckets=b)
    row = F.struct("seq", "side", "ts", "order_id", "pay_channel")
    runs = u.groupBy("tx_id", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.min(row).alias("_first"), F.max(row).alias("_last"))
    restart = F.when((F.col("_len") >= 2) | (F.col("_run") == 1), F.col("_run"))
    runs = scan.running(runs, ["tx_id"], ["_run"], {"_r": ("max", restart)}, buckets=runs_b)
    runs = runs.withColumn("_avail", F.pmod(F.col("_run") - F.col("_r"), F.lit(2)) == 0)
    runs = scan.neighbours(runs, ["tx_id"], ["_run"], ["_avail", "_last"], lags=1, prefix="_q_",
                           buckets=runs_b)
    m = runs.where(F.coalesce(F.col("_q_prev1__avail"), F.lit(False)))
    a, b = F.col("_first"), F.col("_q_prev1__last")
    p = F.when(a["side"] == 0, a).otherwise(b)
    r = F.when(a["side"] == 0, b).otherwise(a)
    return m.select("tx_id", p["order_id"].alias("order_id"), p["ts"].alias("pay_ts"),
                    r["ts"].alias("receipt_ts"), r["pay_channel"].alias("pay_channel"),
                    p["seq"].alias("pay_seq"), r["seq"].alias("receipt_seq"))


def match_pending(rows: DataFrame, expire_after: int) -> DataFrame:
    """Follow each transaction's rows (``tx_id, side, seq, ts, order_id, pay_channel, _wm``: the
    watermark before the row) in arrival order. Each side holds one pending row at most. A row
    pairs with the other side's pending row if their times differ by at most ``expire_after``
    and the watermark hasn't passed that row's time by more; else it becomes its side's.

    Returns pairs, rows that stay alone (replaced or expired) and rows still pending, told
    apart by ``kind``: 'pair', 'alone', 'pending'. A transaction with one row per side, as
    nearly all have, needs a single comparison; only others walk through their rows."""
    row = F.struct("seq", "side", "ts", "order_id", "pay_channel", "_wm")
    sides = rows.groupBy("tx_id").agg(
        *[F.count_if(F.col("side") == s).alias(f"n{s}") for s in (0, 1)],
        *[F.max(F.when(F.col("side") == s, row)).alias(name) for s, name in ((0, "p"), (1, "r"))])
    several = (F.col("n0") > 1) | (F.col("n1") > 1)
    p, r = F.col("p"), F.col("r")
    first, second = F.when(r["seq"] >= p["seq"], p).otherwise(r), F.when(r["seq"] >= p["seq"], r).otherwise(p)
    meet = ((F.abs(p["ts"] - r["ts"]) <= expire_after)
            & F.coalesce(second["_wm"] <= first["ts"] + F.lit(expire_after), F.lit(True)))

    def out(p: Column, r: Column, kind: str) -> Column:
        return F.struct(p["order_id"].alias("order_id"), p["ts"].alias("pay_ts"), r["ts"].alias("receipt_ts"),
                        r["pay_channel"].alias("pay_channel"), p["seq"].alias("pay_seq"), r["seq"].alias("receipt_seq"),
                        F.lit(kind).alias("kind"))
    none = F.lit(None).cast(sides.schema["p"].dataType)
    single = F.when(meet, F.array(out(p, r, "pair"))).otherwise(F.array_compact(F.array(
        F.when(p.isNotNull(), out(p, none, "pending")), F.when(r.isNotNull(), out(none, r, "pending")))))
    plain = sides.where(~several).select("tx_id", F.inline(single))

    def walk(key, own):
        pending = {0: None, 1: None}
        for rec in own:
            for s in (0, 1):
                q = pending[s]
                if q is not None and rec["_wm"] is not None and rec["_wm"] > q["ts"] + expire_after:
                    pending[s] = None
                    yield _sole(q, "alone")
            side = rec["side"]
            o = pending[1 - side]
            if o is not None and abs(o["ts"] - rec["ts"]) <= expire_after:
                pending[1 - side] = None
                yield {**(_pair(rec, o) if side == 0 else _pair(o, rec)), "kind": "pair"}
            else:
                if pending[side] is not None:
                    yield _sole(pending[side], "alone")
                pending[side] = rec
        yield from (_sole(q, "pending") for q in pending.values() if q is not None)

    busy = sides.where(several).select(F.col("tx_id").alias("_tx"))
    walked = rows.join(busy, F.col("tx_id").eqNullSafe(F.col("_tx")), "left_semi")
    return plain.unionByName(keyed_fold(walked, ["tx_id"], ["seq", "side"], walk, T.StructType(
        [*PAIR_SCHEMA.fields, T.StructField("kind", T.StringType())])))


def _sole(row: dict, kind: str) -> dict:
    own = ({"order_id": row["order_id"], "pay_ts": row["ts"], "pay_seq": row["seq"]} if row["side"] == 0 else
           {"receipt_ts": row["ts"], "pay_channel": row["pay_channel"], "receipt_seq": row["seq"]})
    return {"tx_id": row["tx_id"], **own, "kind": kind}


def high_marks(rows: DataFrame) -> DataFrame:
    """Add the highest time among each side's earlier rows, ``_mp`` and ``_mr``."""
    return scan.running(rows, [], ["seq"], {
        "_mp": ("max", F.when(F.col("side") == 0, F.col("ts"))),
        "_mr": ("max", F.when(F.col("side") == 1, F.col("ts")))}, exclusive=True)


def slower(mp: Column, mr: Column, delay: int) -> Column:
    """Watermark of two inputs: that of the slower one, none until both have one."""
    return F.when(mp.isNotNull() & mr.isNotNull(), F.least(mp, mr) - F.lit(delay))


def reconcile_with_timeout(pays: DataFrame, receipts: DataFrame, delay: int,
                           expire_after: int) -> DataFrame:
    """Reconciliation with expiry: the pairs of :func:`match_pending`. The watermark before a
    row is the smaller, over the two inputs, of the highest event time among that input's
    earlier arrivals, minus ``delay``. Both are keyless prefix maxima over arrival order, split
    into ranges by :mod:`scan`."""
    rows = high_marks(tagged_union(pays, receipts)).withColumn("_wm", slower(F.col("_mp"), F.col("_mr"), delay))
    return match_pending(rows, expire_after).where("kind = 'pair'").drop("kind")


def asof_label(rows: DataFrame, control: DataFrame, ts: str, control_ts: str,
               value: str, out: str) -> DataFrame:
    """Attach to each row the control ``value`` in force at its time (the
    control row with the largest ``control_ts`` not after ``ts``), or null.

    Rows and control changes are merged in time order, and the last change is
    carried along as a running maximum. No row meets another, so both sides
    may be of any size."""
    kind = control.schema[value].dataType
    tagged = rows.select("*", F.lit(1).alias("_side"), F.lit(None).cast(kind).alias("_value")).unionByName(
        control.select(F.col(control_ts).alias(ts), F.lit(0).alias("_side"), F.col(value).alias("_value")),
        allowMissingColumns=True)
    tagged = scan.running(tagged, [], [ts, "_side"], {
        "_last": ("max", F.when(F.col("_side") == 0, F.struct(F.col(ts), F.col("_value"))))})
    return tagged.where("_side = 1").withColumn(out, F.col("_last._value")).drop("_side", "_value", "_last")
