"""Continuous watches against plain Python over made-up rows: read at once, in small batches,
and with stops in between."""

import random

import pytest

from kestrel.operators.joins import tagged_union
from kestrel.sources.schemas import FEEDS
from kestrel.streaming import stateful, watches


# Arrival positions are this large, beyond what doubles can tell apart.
FIRST = 177 * 10**15


class Feed:
    """Rows of some feeds, which arrive in files one after the other, by ``seq`` if they have one."""

    def __init__(self, spark, path, **tables):
        self.spark, self.path, self.tables = spark, path, tables

    def arrive(self, part, parts):
        for name, rows in self.tables.items():
            place = [row[FEEDS[name].names.index("seq")] % 10**6 if "seq" in FEEDS[name].names else i * 50 for i, row in enumerate(rows)]
            own = [row for row, at in zip(rows, place) if min(at * parts // 300, parts - 1) == part]
            self.spark.createDataFrame(own, FEEDS[name]).coalesce(1).write.mode("append").parquet(f"{self.path}/{name}")

    def stream(self, name, files=None):
        r = self.spark.readStream.schema(FEEDS[name])
        return (r.option("maxFilesPerTrigger", files) if files else r).parquet(f"{self.path}/{name}")


@pytest.fixture(params=["at once", "batches", "restarts"])
def read(request, spark, tmp_path):
    """run(job, **tables) -> the rows that job(feed, path) returns after all input."""
    def run(job, **tables):
        feed, out = Feed(spark, str(tmp_path / "feeds"), **tables), str(tmp_path / "out")
        if request.param == "at once":
            feed.arrive(0, 1)
            return job(lambda name: feed.stream(name), out)
        for part in range(3):
            feed.arrive(part, 3)
            if request.param == "restarts":
                result = job(lambda name: feed.stream(name), out)
        return result if request.param == "restarts" else job(lambda name: feed.stream(name, 1), out)
    return run


def _times(r, n, spread, late=0.1):
    """Rising times of which some lie back."""
    return [100 + i * spread // n - (r.randint(1, 12) if r.random() < late else 0) for i in range(n)]


def test_logins(read):
    r = random.Random(1)
    rows = [(r.choice("ab"), f"10.0.0.{i % 3}", r.choice(["fail", "fail", "success"]), ts, i)
            for i, ts in enumerate(_times(r, 300, 180))]
    expected, kept, high = [], {}, None
    for user, ip, state, ts, seq in rows:
        if high is not None and ts < high - 2:
            expected.append(("late", user, seq, ts, ip, None, None))
        else:
            kept.setdefault(user, []).append((ts, seq, state, ip))
        high = ts if high is None else max(high, ts)
    for user, own in kept.items():
        own.sort()
        for (ts, seq, state, ip), after in zip(own, [*own[1:], None]):
            if state == "fail" and (after is None or after[0] - ts >= 2):
                expected.append(("timeout", user, seq, ts, ip, None, None))
            elif state == "fail" and after[2] == "fail":
                expected.append(("match", user, seq, ts, ip, after[1], after[0]))
    got = read(lambda stream, out: watches.watch_logins(stream("logins"), out), logins=rows)
    assert got.columns == ["kind", "user_id", "seq", "ts", "ip", "next_seq", "next_ts"]
    assert sorted(map(tuple, got.collect()), key=lambda x: x[2]) == sorted(expected, key=lambda x: x[2])
    assert {x[0] for x in expected} == {"late", "timeout", "match"}


def test_payments(read):
    r = random.Random(2)
    events, receipts = [], []
    for i, ts in enumerate(_times(r, 300, 380)):
        tx = f"t{i // 4 + r.randint(0, 3)}"
        if r.random() < 0.5:
            events.append((i, r.choice(["pay"] * 5 + ["create"]), tx, ts, i))
        else:
            receipts.append((tx, "card", ts, i))
    pays = [(tx, seq, 0, ts, order, None) for order, kind, tx, ts, seq in events if kind == "pay"]
    marks, pending, expected = [None, None], {}, []

    def alone(row):
        tx, seq, side, ts, order, channel = row
        expected.append((tx, order, ts, seq, None, None, None) if side == 0 else (tx, None, None, None, ts, channel, seq))
    for row in sorted(pays + [(tx, seq, 1, ts, None, ch) for tx, ch, ts, seq in receipts], key=lambda x: x[1]):
        tx, seq, side, ts, _, _ = row
        if None not in marks:
            for key in [k for k, q in pending.items() if q[3] + 10 < min(marks) - 2]:
                alone(pending.pop(key))
        other = pending.get((tx, 1 - side))
        if other and abs(other[3] - ts) <= 10:
            p, q = (row, other) if side == 0 else (other, row)
            expected.append((tx, p[4], p[3], p[1], q[3], q[5], q[1]))
            del pending[tx, 1 - side]
        else:
            if (tx, side) in pending:
                alone(pending[tx, side])
            pending[tx, side] = row
        marks[side] = max(ts, marks[side] or ts)
    for row in pending.values():
        alone(row)

    def job(stream, out):
        return watches.audit_payments(stream("order_events").where("event_type = 'pay'"), stream("receipts"), out)
    got = read(job, order_events=events, receipts=receipts)
    columns = ["tx_id", "order_id", "pay_ts", "pay_seq", "receipt_ts", "pay_channel", "receipt_seq"]
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(expected, key=str)


def test_hot_items(read):
    r = random.Random(3)
    rows = [(i, r.randint(1, 6), 1, r.choice(["pv", "pv", "pv", "buy"]), ts, i) for i, ts in enumerate(_times(r, 300, 150, 0.2))]
    rows[200] = (200, 1, 1, "pv", 20, 200)
    counts, late, high = {}, [], None
    for user, item, _, behavior, ts, seq in rows:
        if behavior == "pv":
            starts = [ts - ts % 10 - 10 * k for k in range(3)]
            taken = [s for s in starts if high is None or high - 2 < s + 30 + 2]
            for s in taken:
                counts.setdefault(s, {}).setdefault(item, 0)
                counts[s][item] += 1
            if not taken:
                late.append((user, item, ts, seq))
        high = ts if high is None else max(high, ts)
    expected = [(s, s + 30, k, item, n) for s, own in counts.items()
                for k, (n, item) in enumerate(sorted((-n, item) for item, n in own.items())[:3], 1) for n in [-n]]
    got = []

    def job(stream, out):
        board, dropped = watches.hot_item_board(stream("user_behavior"), out)
        got[:] = sorted(map(tuple, dropped.collect()))
        return board
    assert sorted(map(tuple, read(job, user_behavior=rows).collect())) == sorted(expected)
    assert got == sorted(late) and late


def test_labels(read):
    r = random.Random(4)
    rows = [(r.choice("ab"), ts, None if i % 9 == 0 else i / 2, i) for i, ts in enumerate(_times(r, 300, 100))]
    flags = [(150, "1"), (110, "0"), (130, "1 "), (190, "off"), (105, "1"), (170, "0")]
    expected = [(seq, id_, ts, t, max(((f, v) for f, v in flags if f <= ts), default=(0, None))[1]) for id_, ts, t, seq in rows]
    got = read(lambda stream, out: watches.label_readings(stream("temperatures"), stream("control_flags"), out),
               temperatures=rows, control_flags=flags)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_rise_alerts(read):
    r = random.Random(5)
    clock = sorted(r.randint(0, 60_000) for _ in range(300))
    rows = [(r.choice("aaabc"), i, r.choice([None, 1.0, 2.0, 2.0, 3.0]), FIRST + i, clock[i]) for i in range(280)]
    rows += [("b", i, 5.0, FIRST + i, 90_000 + i) for i in range(280, 300)]  # the others are silent from here on
    last, timer, expected = {}, {}, []
    for id_, _, vc, seq, proc in rows:
        if vc is None:
            continue
        if id_ in timer and proc >= timer[id_][0]:
            expected.append((id_, *timer.pop(id_)))
        if id_ not in last or vc > last[id_]:
            timer.setdefault(id_, (proc + 5000, seq))
        elif vc < last[id_]:
            timer.pop(id_, None)
        last[id_] = vc
    expected += [(id_, *t) for id_, t in timer.items()]
    outs = []

    def job(stream, out):
        outs.append(out)
        return stateful.rise_alerts(stream("water_levels"), out)
    got = read(job, water_levels=rows)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert sorted(x["ts"] for x in got.sparkSession.read.parquet(outs[0] + "/main").collect()) == list(range(300))


def test_sessions(read):
    r = random.Random(6)
    rows = [(r.choice([1, 1, 2, 3]), r.randint(1, 9), None, r.choice(["pv", "buy", "cart"]), r.randint(0, 900) * 10, i) for i in range(300)]
    expected = []
    for user in (1, 2, 3):
        own, last = [], None
        for _, item, _, behavior, ts, _ in sorted((x for x in rows if x[0] == user), key=lambda x: x[4]):
            if last is None or ts - last > 100:
                own.append([])
            own[-1].append((ts, item, behavior))
            last = ts
        expected += [(user, s[0][0], s[-1][0], len(s), len({x[1] for x in s}), *(sum(x[2] == b for x in s) for b in ("pv", "buy")))
                     for s in own]
    got = read(lambda stream, out: stateful.sessions(stream("user_behavior"), out, gap=100), user_behavior=rows)
    assert got.columns == ["user_id", "session_start", "session_end", "events", "items", "views", "purchases"]
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 20


@pytest.fixture()
def two_groups(monkeypatch):
    """Keys share two entries of the state."""
    monkeypatch.setattr(stateful, "GROUPS", 2)


def test_sessions_of_users_that_share_state(read, two_groups):
    test_sessions(read)


def test_sessions_without_a_user(read, two_groups):
    rows = [(user, 1, None, "pv", ts, i * 100) for i, (user, ts) in enumerate([(None, 10), (0, 20), (None, 30)])]
    got = read(lambda stream, out: stateful.sessions(stream("user_behavior"), out, gap=100), user_behavior=rows)
    assert sorted(map(tuple, got.collect()), key=str) == [(0, 20, 20, 1, 1, 1, 0), (None, 10, 30, 2, 1, 2, 0)]


def test_outer_join_changes(read):
    r = random.Random(7)
    sides = [(f"t{r.randint(0, 90)}", r.random() < 0.5, i) for i in range(300)]
    pays = [(FIRST + seq, "pay", tx, seq * 2, FIRST + seq) for tx, pay, seq in sides if pay]
    receipts = [(tx, "card", seq * 2, FIRST + seq) for tx, pay, seq in sides if not pay]
    # The join as it stands after each row, by its definition.
    def join(rows):
        out = set()
        for tx in {tx for tx, _, _ in rows}:
            p, q = ([seq for t, pay, seq in rows if t == tx and pay == side] for side in (True, False))
            out |= {(tx, a, b) for a in p or [None] for b in q or [None]}
        return out
    expected, before = [], set()
    for k in range(1, len(sides) + 1):
        now = join(sides[:k])
        expected += [(k - 1, op, *row) for op, rows in (("-", before - now), ("+", now - before)) for row in rows]
        before = now

    def job(stream, out):
        return stateful.outer_join_changes(tagged_union(stream("order_events"), stream("receipts")), out)
    got = read(job, order_events=pays, receipts=receipts)
    got = got.collect()
    rows = [(x["seq"] - FIRST, x["op"], x["tx_id"], *(s if s is None else s - FIRST for s in (x["pay_seq"], x["receipt_seq"]))) for x in got]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    for x, (*_, pay, receipt) in zip(got, rows):
        assert (x["order_id"], x["pay_ts"]) == ((None, None) if pay is None else (x["pay_seq"], 2 * pay))
        assert (x["pay_channel"], x["receipt_ts"]) == ((None, None) if receipt is None else ("card", 2 * receipt))


def test_outer_join_changes_of_transactions_that_share_state(read, two_groups):
    test_outer_join_changes(read)


def test_outer_join_changes_keep_odd_values(read):
    odd = [None, "", " t", 'a"b\\', "müller 支付", "a,b\nc"]
    pays = [(None if k == 2 else FIRST + k, "pay", tx, 2**62 + k, FIRST + k) for k, tx in enumerate(odd)]
    receipts = [(tx, None if k == 1 else tx or "card", -k, FIRST + 100 + k) for k, tx in enumerate(odd)]
    expected = []
    for (order, _, tx, ts, seq), (_, channel, receipt_ts, receipt_seq) in zip(pays, receipts):
        alone = (tx, order, ts, seq, None, None, None)
        expected += [(seq, "+", *alone), (receipt_seq, "-", *alone),
                     (receipt_seq, "+", tx, order, ts, seq, receipt_ts, channel, receipt_seq)]
    got = read(lambda stream, out: stateful.outer_join_changes(tagged_union(stream("order_events"), stream("receipts")), out),
               order_events=pays, receipts=receipts)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_outer_join_changes_keep_a_batch_as_one_entry_of_each_group(spark, tmp_path, two_groups):
    feed, out = Feed(spark, str(tmp_path / "feeds"), order_events=[(k, "pay", f"t{k}", k, k) for k in range(50)],
                     receipts=[(f"t{k}", "card", k, 100 + k) for k in range(50)]), str(tmp_path / "out")
    feed.arrive(0, 1)
    assert stateful.outer_join_changes(tagged_union(feed.stream("order_events"), feed.stream("receipts")), out).count() == 150
    assert stateful.stored_state(spark, out, "rows").count() == 2


def test_rolling_sums(read):
    r = random.Random(8)
    rows = [(r.choice("aaab"), ts, r.choice([None, 1.0, 2.0, 5.0]), FIRST + i, 0) for i, ts in enumerate(_times(r, 298, 500))]
    rows += [("c", 2000, None, FIRST + 298, 0), ("a", 2001, 1.0, FIRST + 299, 0)]
    kept, late, high, expected = {}, [], None, []
    for id_, ts, vc, seq, _ in rows:
        if high is not None and ts < high - 5:
            late.append((seq, id_, ts, vc))
        else:
            kept.setdefault(id_, []).append((ts, seq, vc))
        high = ts if high is None else max(high, ts)

    def total(values):
        values = [v for v in values if v is not None]
        return sum(values) if values else None
    for id_, own in kept.items():
        own.sort(key=lambda x: x[:2])
        for k, (ts, seq, vc) in enumerate(own):
            expected.append((seq, id_, ts, vc, total(x[2] for x in own[:k + 1]), total(x[2] for x in own if x[0] <= ts),
                             total(x[2] for x in own[max(k - 3, 0):k + 1]), total(x[2] for x in own if ts - 20 <= x[0] <= ts)))
    got = []

    def job(stream, out):
        sums, dropped = watches.rolling_sums(stream("water_levels"), out, delay=5, span=20)
        got[:] = sorted(map(tuple, dropped.collect()))
        return sums
    assert sorted(map(tuple, read(job, water_levels=rows).collect())) == sorted(expected)
    assert got == sorted(late) and late
