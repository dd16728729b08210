"""Sequential jobs (state machines) against brute-force Python versions on
randomly generated small feeds with repeated keys, re-deliveries, ties and
nulls. The Spark side also runs with ordered scans cut into tiny ranges."""

import random

import pytest

from kestrel.plans import JOBS


def orders_and_receipts(seed):
    rnd = random.Random(seed)
    seq = iter(range(1, 10_000))
    pays, recs = [], []
    for tx in range(40):
        tx_id = f"tx{tx:03d}"
        base_ts = rnd.randint(0, 200)
        for _ in range(rnd.choice([0, 1, 1, 2, 3])):
            pays.append((rnd.randint(1, 30), "pay", tx_id, base_ts + rnd.randint(-15, 15), next(seq)))
        for _ in range(rnd.choice([0, 1, 1, 2])):
            recs.append((tx_id, rnd.choice(["card", "wallet"]), base_ts + rnd.randint(-15, 15),
                         next(seq)))
    pays.append((99, "create", "", 5, next(seq)))
    # Interleave arrival positions of the two feeds.
    allseq = list(range(1, len(pays) + len(recs) + 1))
    rnd.shuffle(allseq)
    pays = [p[:4] + (allseq[i],) for i, p in enumerate(pays)]
    recs = [r[:3] + (allseq[len(pays) + i],) for i, r in enumerate(recs)]
    return pays, recs


def brute_reconcile(pays, recs, delay=None, expire=None):
    events = [(p[4], 0, p) for p in pays if p[1] == "pay"] + [(r[3], 1, r) for r in recs]
    events.sort(key=lambda e: (e[0], e[1]))
    high = {0: None, 1: None}
    pending = {}
    out = []
    for seqno, side, row in events:
        ts = row[3] if side == 0 else row[2]
        tx = row[2] if side == 0 else row[0]
        st = pending.setdefault(tx, {0: None, 1: None})
        if expire is not None:
            if high[0] is not None and high[1] is not None:
                wm = min(high[0], high[1]) - delay
                for s in (0, 1):
                    if st[s] is not None and wm > st[s][1] + expire:
                        st[s] = None
        o = st[1 - side]
        if o is not None and (expire is None or abs(o[1] - ts) <= expire):
            p, r = ((row, ts), o) if side == 0 else (o, (row, ts))
            out.append((tx, p[0][0], p[1], r[1], r[0][1], p[0][4], r[0][3]))
            st[1 - side] = None
        else:
            st[side] = (row, ts)
        high[side] = ts if high[side] is None else max(high[side], ts)
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reconcile_matches_state_machine(spark, feeds, seed):
    _check_reconcile(spark, feeds, seed)


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize("seed", [6])
def test_reconcile_matches_state_machine_small_ranges(spark, feeds, seed):
    _check_reconcile(spark, feeds, seed)


def _check_reconcile(spark, feeds, seed):
    pays, recs = orders_and_receipts(seed)
    base = feeds(order_events=pays, receipts=recs)
    got = sorted(tuple(r) for r in JOBS["order_receipt_reconcile"](spark, base).collect())
    assert got == brute_reconcile(pays, recs)


@pytest.mark.usefixtures("small_buckets")
def test_reconcile_busy_and_missing_transaction_ids(spark, feeds):
    rnd = random.Random(7)
    ids = [rnd.choice(["busy", None, f"tx{k // 3}"]) for k in range(300)]
    pays = [(k, "pay", tx, k, k) for k, tx in enumerate(ids) if k % 3]
    recs = [(tx, "card", k, k) for k, tx in enumerate(ids) if not k % 3]
    base = feeds(order_events=pays, receipts=recs)
    got = [tuple(r) for r in JOBS["order_receipt_reconcile"](spark, base).collect()]
    order = lambda r: r[5]
    expected = [r for tx in {*ids} for r in brute_reconcile([p for p in pays if p[2] == tx], [r for r in recs if r[0] == tx])]
    assert sorted(got, key=order) == sorted(expected, key=order)


@pytest.mark.usefixtures("small_buckets")
def test_reconcile_shuffles_ordinary_transactions_once(spark, feeds):
    base = feeds(order_events=[(k, "pay", f"tx{k}", k, 2 * k) for k in range(200)],
                 receipts=[(f"tx{k}", "card", k, 2 * k + 1) for k in range(200)])
    pairs = JOBS["order_receipt_reconcile"](spark, base)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert pairs.count() == 200


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize("seed", [4, 5])
def test_reconcile_with_timeout_matches_state_machine(spark, feeds, seed):
    pays, recs = orders_and_receipts(seed)
    base = feeds(order_events=pays, receipts=recs)
    got = sorted(tuple(r) for r in JOBS["order_receipt_reconcile_timeout"](spark, base).collect())
    assert got == brute_reconcile(pays, recs, delay=2, expire=10)


def water_rows(seed, n=300):
    rnd = random.Random(seed)
    rows, proc = [], 0
    for s in range(1, n + 1):
        proc += rnd.choice([0, 500, 2000, 4000, 6000, 30_000_000])
        vc = rnd.choice([None, 1.0, 2.0, 3.0, 3.0])
        rows.append((rnd.choice(["a", "b", "c"]), rnd.randint(0, 100_000), vc, s, proc))
    return rows


def brute_rise_alerts(rows):
    out = []
    by = {}
    for r in sorted(rows, key=lambda r: r[3]):
        if r[2] is None:
            continue
        by.setdefault(r[0], []).append(r)
    for k, rs in by.items():
        prev, timer = None, None
        for r in rs:
            if timer and r[4] >= timer[0]:
                out.append((k, timer[0], timer[1]))
                timer = None
            if prev is None or r[2] > prev:
                if timer is None:
                    timer = (r[4] + 5000, r[3])
            elif r[2] < prev:
                timer = None
            prev = r[2]
        if timer:
            out.append((k, timer[0], timer[1]))
    return sorted(out)


def brute_dedup_daily(rows):
    out, last = [], {}
    for r in sorted(rows, key=lambda r: r[3]):
        if r[0] not in last or r[4] >= last[r[0]] + 86_400_000:
            last[r[0]] = r[4]
            out.append(r[3])
    return sorted(out)


@pytest.fixture(params=["fold", "chain"])
def hot_path(request, spark):
    """Run each key through the per-key fold, or treat every key as hot so
    the parallel greedy-chain path is used (with tiny scan ranges)."""
    from kestrel.operators.dedup import MAX_ROWS_CONF
    from kestrel.operators.scan import ROWS_PER_BUCKET_CONF
    if request.param == "chain":
        spark.conf.set(MAX_ROWS_CONF, "10")
        spark.conf.set(ROWS_PER_BUCKET_CONF, "17")
    yield request.param
    spark.conf.unset(MAX_ROWS_CONF)
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("seed", [7, 8])
def test_rise_alerts_and_daily_dedup(spark, feeds, seed, hot_path):
    rows = water_rows(seed)
    base = feeds(water_levels=rows)
    got = sorted(tuple(r) for r in JOBS["water_rise_alerts"](spark, base).collect())
    assert got == brute_rise_alerts(rows)
    kept = sorted(r.seq for r in JOBS["water_dedup_daily"](spark, base).collect())
    assert kept == brute_dedup_daily(rows)


@pytest.mark.usefixtures("small_buckets")
def test_triggered_window_with_condition(spark, feeds):
    from pyspark.sql import functions as F

    from kestrel.plans.water import water_triggered_window
    rows = water_rows(9, 60)
    base = feeds(water_levels=rows)
    got = sorted(tuple(r) for r in water_triggered_window(
        spark, base, F.col("vc") == 3.0).select("id", "fire_seq", "cnt").collect())
    exp, groups = [], {}
    for r in sorted(rows, key=lambda r: r[3]):
        groups.setdefault(r[0], []).append(r)
        if r[2] == 3.0:
            exp.append((r[0], r[3], len(groups[r[0]])))
            groups[r[0]] = []
    assert got == sorted(exp)


def customer_records(rnd, ids, n):
    """Records of the change log, of which some change nothing, come twice or have no id."""
    source, rows = ("shop", "customers"), []
    for pos in range(n):
        row = (rnd.choice(ids), rnd.choice([None, "a", "b"]), rnd.choice([None, "1"]))
        op = rnd.choice("rcuud")
        rows += [(pos, op, pos * 10, source, *((row, None) if op == "d" else (None, row)))] * rnd.choice([1, 1, 1, 2])
    return rows


@pytest.mark.usefixtures("small_buckets")
def test_customer_history_with_a_busy_customer(spark, feeds):
    rnd = random.Random(8)
    rows = customer_records(rnd, [1] * 60 + [None] * 10 + list(range(2, 90)), 400)
    versions, current = [], {}
    for pos, op, ts, _, before, after in dict((r[0], r) for r in rows).values():
        id_, *values = after or before
        if id_ is None or op != "d" and id_ in current and current[id_][1:3] == values:
            continue
        if id_ in current:
            versions.append((*current.pop(id_), ts, False))
        if op != "d":
            current[id_] = [id_, *values, pos, ts]
    versions += [(*v, None, True) for v in current.values()]
    got = JOBS["customer_history"](spark, feeds(customer_changes=rows)).collect()
    position = lambda v: v[3]
    assert sorted(map(tuple, got), key=position) == sorted(versions, key=position)


@pytest.mark.usefixtures("small_buckets")
def test_customer_history_shuffles_records_by_position_and_customer_only(spark, feeds, monkeypatch):
    from kestrel.plans import changes
    monkeypatch.setattr(changes, "stage", lambda rows, name: rows)
    rows = [(pos, "c", pos, ("shop", "customers"), None, (pos, "a", "1")) for pos in range(400)]
    history = changes.customer_history(spark, feeds(customer_changes=rows))
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert history.count() == 400
