"""Hand-built rows for boundary cases: ties, exact limits, nulls, negative
values and repeated rows."""

import pytest
from pyspark.sql import functions as F

from kestrel.plans import JOBS


def w(id_, ts, vc, seq, proc=None):
    return (id_, ts, vc, seq, proc if proc is not None else seq * 10)


def t(id_, ts, temp, seq):
    return (id_, ts, temp, seq)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is not None, v) for v in r))


def test_count_slide_short_early_windows(spark, feeds):
    base = feeds(water_levels=[w("s", i, 1.0, i) for i in range(1, 9)])
    got = rows(JOBS["water_count_slide"](spark, base), "seq", "rows", "sum_vc")
    assert got == [(2, 2, 2.0), (4, 4, 4.0), (6, 5, 5.0), (8, 5, 5.0)]


def test_count_tumble_drops_incomplete_tail(spark, feeds):
    base = feeds(water_levels=[w("s", i, float(i), i) for i in range(1, 13)])
    got = rows(JOBS["water_count_tumble"](spark, base), "block", "first_seq", "last_seq", "sum_vc")
    assert got == [(0, 1, 5, 15.0), (1, 6, 10, 40.0)]


@pytest.mark.usefixtures("small_buckets")
def test_running_max_keeps_first_row_fields_and_max_by_ties(spark, feeds):
    base = feeds(temperatures=[t("s", 1, 10.0, 1), t("s", 2, 30.0, 2), t("s", 3, 30.0, 3)])
    last = JOBS["temperature_running_max"](spark, base).where("seq = 3").first()
    assert (last.ts, last.temperature) == (1, 30.0)
    first = JOBS["temperature_running_max_by"](spark, base).where("seq = 3").first()
    assert first.ts == 2
    from kestrel.plans.temperature import temperature_running_max_by
    latest = temperature_running_max_by(spark, base, ties="last").where("seq = 3").first()
    assert latest.ts == 3


def test_running_aggregates_with_nulls(spark, feeds):
    base = feeds(temperatures=[t("s", 1, None, 1), t("s", 2, -5.0, 2), t("s", 3, None, 3)])
    avg = dict(rows(JOBS["temperature_running_avg"](spark, base), "seq", "avg_temperature"))
    assert avg == {1: None, 2: -5.0, 3: -5.0}
    cnt = dict(rows(JOBS["temperature_running_count"](spark, base), "seq", "cnt"))
    assert cnt == {1: 1, 2: 2, 3: 3}
    top = rows(JOBS["temperature_running_top3"](spark, base), "seq", "rk", "top_seq")
    assert top == [(2, 1, 2), (3, 1, 2)]


def test_jump_alerts_inclusive_flag(spark, feeds):
    base = feeds(temperatures=[t("s", 1, 0.0, 1), t("s", 2, None, 2), t("s", 3, 10.0, 3),
                               t("s", 4, -0.5, 4)])
    got = rows(JOBS["temperature_jump_alerts"](spark, base), "seq", "prev_temperature")
    assert got == [(3, 0.0), (4, 10.0)]
    from kestrel.plans.temperature import temperature_jump_alerts
    strict = rows(temperature_jump_alerts(spark, base, inclusive=False), "seq")
    assert strict == [(4,)]


def test_session_gap_exactly_at_limit_stays_open(spark, feeds):
    base = feeds(water_levels=[w("s", 0, 1.0, 1), w("s", 5000, None, 2), w("s", 10001, 2.0, 3)])
    got = rows(JOBS["water_session_sum"](spark, base), "window_start", "window_end", "cnt", "sum_vc")
    assert got == [(0, 10000, 2, 1.0), (10001, 15001, 1, 2.0)]


def test_sensor_id_hash_example(spark, feeds):
    base = feeds(temperatures=[t("sensor1", 1, 1.0, 1), t("", 1, 1.0, 2), t("é_x", 1, 1.0, 3)])
    got = dict(rows(JOBS["sensor_id_hash"](spark, base), "id", "hash"))
    assert got["sensor1"] == -24915893
    assert got[""] == 0

    def java_hash(s):
        h = 0
        units = s.encode("utf-16-be")
        for i in range(0, len(units), 2):
            h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
        h = (h * 13) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h
    assert got["é_x"] == java_hash("é_x")


def test_sensor_line_parsing(spark, feeds):
    # Made-up lines covering the valid and invalid shapes of the raw file.
    lines = ["sensor_1,1700000000,12.5", " sensor_2 , 1700000000123 , -3 ", "junk", "",
             "sensor_3,17000.5,1.0", "sensor_4,1700000000,N/A", "sensor_5,1700000000",
             ",1700000000,1.0", "sensor_6,1700000000,1.0,extra", "sensor_7,0001,+.5"]
    base = feeds(sensor_lines=[(l, i) for i, l in enumerate(lines)])
    got = rows(JOBS["sensor_lines_ingest"](spark, base), "line_no", "id", "ts_ms", "temperature")
    assert got == [(0, "sensor_1", 1700000000000, 12.5), (1, "sensor_2", 1700000000123, -3.0),
                   (9, "sensor_7", 1000, 0.5)]
    from kestrel.plans.temperature import sensor_lines_quarantine
    bad = [r[0] for r in rows(sensor_lines_quarantine(spark, base), "line_no")]
    assert bad == [2, 3, 4, 5, 6, 7, 8]


def test_split_outputs_keep_main(spark, feeds):
    base = feeds(temperatures=[t("s", 1, 31.0, 1), t("s", 2, 30.0, 2), t("s", 3, None, 3)])
    from kestrel.plans.temperature import temperature_split_outputs
    assert rows(temperature_split_outputs(spark, base), "tag", "seq") == [
        ("high", 1), ("main", 2), ("main", 3)]
    assert rows(temperature_split_outputs(spark, base, keep_main=True), "tag", "seq") == [
        ("high", 1), ("main", 1), ("main", 2), ("main", 3)]


def test_words_split_on_space_comma_tab(spark, feeds):
    base = feeds(text_lines=[(" a,b\t\tc  a ", 1), ("", 2), ("Stream,stream", 3)])
    got = rows(JOBS["line_tokens"](spark, base), "line_no", "pos", "word")
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (1, 3, "a"), (3, 0, "Stream"),
                   (3, 1, "stream")]
    assert rows(JOBS["keyword_lines"](spark, base), "line_no") == [(3,)]


def test_sampled_window_ignores_gaps(spark, feeds):
    base = feeds(water_levels=[w("s", 4999, 1.0, 1), w("s", 5000, 2.0, 2),
                               w("s", 120_001, 3.0, 3)])
    got = rows(JOBS["water_sampled_window"](spark, base), "window_start", "cnt")
    assert got == [(0, 1), (120_000, 1)]


def test_approx_distinct_within_bound(spark):
    import os
    from conftest import data_dir
    base = os.path.join(data_dir(), "sf0.01")
    exact = {r[0]: r[1] for r in JOBS["unique_visitors_hourly"](spark, base)
             .select("window_start", "uv").collect()}
    est = {r[0]: r[1] for r in JOBS["unique_visitors_hourly_approx"](spark, base)
           .select("window_start", "uv_est").collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert est[k] >= 1 and abs(est[k] - v) <= 0.05 * v


def test_channel_totals_keep_null_channel_apart(spark, feeds):
    base = feeds(marketing_events=[(1, "install", None, 1), (2, "install", "a", 2),
                                   (2, "install", "a", 2)])
    got = rows(JOBS["channel_behavior_counts"](spark, base), "level", "channel", "cnt")
    assert got == [("channel", None, 1), ("channel", "a", 2), ("total", None, 3)]


def test_partition_profile_covers_every_row(spark):
    import os
    from conftest import data_dir
    base = os.path.join(data_dir(), "sf0.001")
    p = JOBS["partition_skew_profile"](spark, base)
    total = p.agg(F.sum("rows")).first()[0]
    from kestrel.sources import read_feed
    assert total == read_feed(spark, base, "user_behavior").count()


def test_skew_profile_lists_empty_partitions(spark, feeds):
    from kestrel.plans.shop import partition_skew_profile
    base = feeds(user_behavior=[(1, 5, 1, "pv", 10, 1), (2, 5, 1, "pv", 11, 2)])
    got = partition_skew_profile(spark, base, partitions=4).collect()
    assert sorted(r.partition for r in got) == [0, 1, 2, 3]
    assert sorted((r.rows, r.share, r.vs_mean) for r in got) == [(0, 0, 0)] * 3 + [(2, 1, 4)]
