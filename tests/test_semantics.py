"""Operator semantics on small hand-built inputs with known answers."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import aggregates, alerts, lateness, routing, state, transforms, windows
from sensorflow.plans import tables
from sensorflow.plans.ordered import chunks
from sensorflow.sinks.jdbc import upserted_table
from sensorflow.jobs.sinks import latest_temp_entries

T0 = 1777852800  # midnight
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# readings made up for these tests: (seq, id, ts, temperature)
SEVEN = [
    (1, "sensor_3", T0 + 2, 12.5),
    (2, "sensor_1", T0 + 4, 41.0),
    (3, "sensor_1", T0 + 9, 44.5),
    (4, "sensor_12", T0 + 11, 29.0),
    (5, "sensor_1", T0 + 13, 40.0),
    (6, "sensor_1", T0 + 21, 46.5),
    (7, "sensor_8", T0 + 22, 7.25),
]


def _readings(spark, rows, clock_is_ts=True):
    data = [(seq, EPOCH + timedelta(seconds=ts if clock_is_ts else seq), id_, ts, t) for seq, id_, ts, t in rows]
    return spark.createDataFrame(data, "seq long, arrived_at timestamp, id string, ts long, temperature double")


@pytest.fixture()
def seven(spark):
    return _readings(spark, SEVEN)


def _lines(spark, rows):
    data = [(seq, EPOCH, f"{id_},{ts},{t}") for seq, id_, ts, t in rows]
    return spark.createDataFrame(data, "seq long, arrived_at timestamp, line string")


def test_line_level_operators(spark):
    lines = _lines(spark, SEVEN)
    assert [r[1] for r in transforms.line_lengths(lines).orderBy("seq").collect()] == [24, 24, 24, 25, 24, 24, 24]
    assert transforms.split_fields(lines).count() == 21
    assert [r[0] for r in transforms.filter_prefix(lines).orderBy("seq").collect()] == [2, 3, 4, 5, 6]


def test_selections_and_routing(spark, seven):
    assert [r[0] for r in tables.select_where(seven, "sensor_1").orderBy("seq").collect()] == [2, 3, 5, 6]
    tagged = routing.split_high_low(seven)
    high = sorted(r.seq for r in tagged.filter("label = 'high'").collect())
    low = sorted(r.seq for r in tagged.filter("label = 'low'").collect())
    assert high == [2, 3, 5, 6] and low == [1, 4, 7] and tagged.filter("label = 'all'").count() == 7
    assert routing.union_high_low(seven).count() == 14
    warn = {r.seq: (r.temperature, r.status) for r in routing.connect_warnings(seven).collect()}
    assert warn[1] == (None, "normal") and warn[2] == (41.0, "high temp warning")


def test_thirty_and_nan_are_low(spark):
    df = _readings(spark, [(1, "a", 1, 30.0), (2, "a", 2, float("nan")), (3, "a", 3, 30.1)])
    got = {r.seq: r.branch for r in routing.side_output(df).collect()}
    assert got == {1: "lowTemp", 2: "lowTemp", 3: "main"}


def test_rolling_aggregates(spark, seven):
    rmax = {r.seq: (r.max_ts - T0, r.max_temperature) for r in aggregates.rolling_max_reading(seven).collect()}
    assert [rmax[s] for s in (2, 3, 5, 6)] == [(4, 41.0), (9, 44.5), (9, 44.5), (21, 46.5)]
    red = {r.seq: (r.ts - T0, r.max_temperature) for r in aggregates.rolling_reduce_reading(seven).collect()}
    assert [red[s] for s in (2, 3, 5, 6)] == [(4, 41.0), (9, 44.5), (13, 44.5), (21, 46.5)]


def test_equal_extremes_keep_lower_seq(spark):
    df = _readings(spark, [(1, "a", 100, 5.0), (2, "a", 101, 5.0), (3, "a", 102, 1.0)])
    rmax = {r.seq: r.max_seq for r in aggregates.rolling_max_reading(df).collect()}
    assert rmax == {1: 1, 2: 1, 3: 1}
    cold = windows.coldest_per_window(_readings(spark, [(1, "a", 0, 2.0), (2, "a", 1, 2.0)]), 15).first()
    assert cold.seq == 1


def test_nan_ranks_above_numbers(spark):
    df = _readings(spark, [(1, "a", 0, 3.0), (2, "a", 1, float("nan")), (3, "a", 2, 9.0), (4, "b", 0, float("nan"))])
    rmax = {r.seq: r.max_seq for r in aggregates.rolling_max_reading(df).collect()}
    assert rmax == {1: 1, 2: 2, 3: 2, 4: 4}
    cold = {r.id: r.seq for r in windows.coldest_per_window(df, 15).collect()}
    assert cold == {"a": 1, "b": 4}


def test_counts_and_changelog(spark, seven):
    counts = {r.id: (r["count"], r.avgTemp) for r in tables.table_count_avg(seven).collect()}
    assert counts["sensor_1"][0] == 4 and math.isclose(counts["sensor_1"][1], 43.0)
    log = aggregates.count_avg_changelog(seven).collect()
    assert len(log) == 10 and sum(r.is_add for r in log) == 7
    n = {r.seq: r.n for r in state.keyed_running_count(seven).collect()}
    assert [n[s] for s in range(1, 8)] == [1, 1, 2, 1, 3, 4, 1]
    assert [r.n for r in state.bucket_running_count(seven).orderBy("seq").collect()] == list(range(1, 8))


def test_processing_windows(spark, seven):
    w = {(r.id, r.window_start): (r["count"],) for r in windows.window_counts(seven).collect()}
    start1 = EPOCH + timedelta(seconds=T0)
    assert w[("sensor_1", start1.replace(tzinfo=None))] == (3,) or w.get(("sensor_1", start1)) == (3,)
    sums = {r.id + str(r.seq): r.temperature for r in windows.window_sum_first(seven).collect()}
    assert math.isclose(sums["sensor_12"], 125.5) and math.isclose(sums["sensor_16"], 46.5)
    ends = sorted((r.window_end_ms, r["count"]) for r in windows.window_end_counts(seven).collect()
                  if r.id == "sensor_1")
    assert ends == [((T0 + 15) * 1000, 3), ((T0 + 30) * 1000, 1)]


def test_coldest_per_window(spark, seven):
    got = sorted((r.window_start - T0, r.seq) for r in windows.coldest_per_window(seven, 15).collect())
    assert got == [(0, 1), (0, 4), (0, 5), (15, 6), (15, 7)]


def test_count_windows(spark, seven):
    avg = [r.avg_temp for r in windows.count_window_average(seven).orderBy("n").collect()]
    assert len(avg) == 2 and math.isclose(avg[0], 42.75) and math.isclose(avg[1], 43.0)
    ramp = _readings(spark, [(i, "a", i, float(i)) for i in range(1, 14)])
    got = [r.avg_temp for r in windows.count_window_average(ramp).orderBy("n").collect()]
    assert got == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]
    tumbling = windows.count_window_tumbling(ramp).collect()
    assert len(tumbling) == 1 and tumbling[0].avg_temp == 5.5 and tumbling[0].last_seq == 10


def test_session_windows(spark):
    df = _readings(spark, [(1, "a", 0, 1.0), (2, "a", 60, 1.0), (3, "a", 121, 1.0), (4, "a", 60, 2.0)])
    got = sorted((r.session_start, r.session_end, r["count"]) for r in windows.session_window_count(df).collect())
    assert got == [(0, 120, 3), (121, 181, 1)]


def test_sliding_windows(spark):
    df = _readings(spark, [(1, "a", 7, 1.0), (2, "a", 12, 3.0)])
    got = sorted((r.window_start, r["count"], r.avg_temp) for r in windows.sliding_window_avg(df).collect())
    assert got == [(-5, 1, 1.0), (0, 2, 2.0), (5, 2, 2.0), (10, 1, 3.0)]


def test_jump_alerts(spark, seven):
    assert alerts.jump_alerts(seven, 10.0).count() == 0
    four = [(r.id, r.last_temp, r.temp) for r in alerts.jump_alerts(seven, 5.0).collect()]
    assert four == [("sensor_1", 40.0, 46.5)]
    df = _readings(spark, [(1, "a", 0, 20.0), (2, "a", 1, 30.0), (3, "b", 0, 6.4), (4, "b", 1, 16.4),
                           (5, "c", 0, float("nan")), (6, "c", 1, 50.0)])
    assert [r.seq for r in alerts.jump_alerts(df, 10.0).collect()] == [2]


def test_rising_alerts_on_seven(spark, seven):
    got = sorted((r.id, int(r.alert_time.timestamp()) - T0) for r in alerts.rising_alerts(seven, 10).collect())
    assert got == [("sensor_1", 31), ("sensor_12", 21), ("sensor_3", 12), ("sensor_8", 32)]


def test_rising_alert_cases(spark):
    cases = {
        "up": [(0, 1), (5, 2), (11, 3), (15, 4)],
        "flat": [(0, 5), (5, 5), (20, 5)],
        "drop": [(0, 5), (9, 4)],
        "edge": [(0, 5), (10, 4)],
        "cold": [(0, -5), (3, -4)],
        "zero": [(0, 0)],
    }
    rows, seq = [], 0
    for key, points in cases.items():
        for t, v in points:
            seq += 1
            rows.append((seq, key, t, float(v)))
    df = _readings(spark, rows)
    got = sorted((r.id, int(r.alert_time.timestamp())) for r in alerts.rising_alerts(df, 10).collect())
    assert got == [("cold", 13), ("flat", 10), ("up", 10), ("up", 21)]


def test_lateness_classes_fixture(spark):
    times = [1000, 1006, 1003, 1007, 1001, 1066, 1004, 1067, 1002]
    df = _readings(spark, [(i + 1, "k", t, float(i)) for i, t in enumerate(times)])
    got = [r["class"] for r in lateness.lateness_classes(df).orderBy("seq").collect()]
    assert got == ["on_time"] * 4 + ["late", "on_time", "late", "on_time", "too_late"]
    assert [r.seq for r in lateness.late_rows(df).collect()] == [9]
    emitted = sorted((r.window_start, r.emission, r.seq) for r in lateness.coldest_with_lateness(df).collect())
    assert [e for e in emitted if e[0] == 990] == [(990, 0, 1), (990, 1, 1), (990, 2, 1)]
    final = {r.window_start: r.seq for r in lateness.coldest_final(df).collect()}
    assert final[990] == 1


def test_in_order_input_has_no_late_rows(spark, seven):
    assert lateness.late_rows(seven).count() == 0
    assert lateness.watermark_ascending(seven).filter("behind").count() == 0


def test_timers(spark, seven):
    assert alerts.event_timers(seven).count() == 7
    dup = _readings(spark, [(1, "a", 5, 1.0), (2, "a", 5, 2.0)])
    assert alerts.processing_timers(dup).count() == 1


def test_keyed_history_and_map(spark):
    df = _readings(spark, [(i, "a", i, float(i)) for i in range(1, 5)])
    hist = [r.history for r in state.keyed_history(df, 2).orderBy("seq").collect()]
    assert hist == [[], [1.0], [1.0, 2.0], [2.0, 3.0]]
    log = spark.createDataFrame([
        (1, EPOCH, "a", "put", "gain", 1.0), (2, EPOCH, "a", "put", "GAIN", 2.0),
        (3, EPOCH, "a", "remove", "gain", None), (4, EPOCH, "a", "put", "off", None),
        (5, EPOCH, "b", "remove", "x", None), (6, EPOCH, "a", "reset", "GAIN", 9.0),
        (7, EPOCH, "a", "put", "gain ", 3.0), (8, EPOCH, "a", "put", "gain ", 3.0)],
        "seq long, set_at timestamp, id string, op string, name string, value double")
    got = {r.id: r.settings for r in state.keyed_map_state(log).collect()}
    assert got == {"a": {"GAIN": 2.0, "off": None, "gain ": 3.0}, "b": {}}


def test_reduce_with_reset(spark):
    df = _readings(spark, [(1, "a", 0, 5.0), (2, "a", 30, 3.0), (3, "a", 200, 1.0), (4, "a", 100, 2.0),
                           (5, "a", 130, float("nan")), (6, "a", 150, 0.0)])
    got = [(r.segment, r.seg_max) for r in state.keyed_reduce_reset(df).orderBy("seq").collect()]
    assert got[:4] == [(1, 5.0), (1, 5.0), (2, 1.0), (3, 2.0)]
    assert got[4][0] == 3 and math.isnan(got[4][1]) and math.isnan(got[5][1])


def test_latest_values_follow_arrival(spark, seven):
    got = {r.field: r.value for r in latest_temp_entries(seven).collect()}
    assert got == {"sensor_1": "46.5", "sensor_3": "12.5", "sensor_12": "29.0", "sensor_8": "7.25"}
    late = _readings(spark, [(1, "a", 100, 1.0), (2, "a", 50, 2.0)])
    assert latest_temp_entries(late).first().value == "2.0"


def test_upserted_table(spark):
    current = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("z", 5.0)], "id string, temp double")
    latest = spark.createDataFrame([("a", 7.0), ("b", 8.0), ("c", 9.0)], "id string, temp double")
    got = sorted((r.id, r.temp) for r in upserted_table(current, latest).collect())
    assert got == [("a", 7.0), ("a", 7.0), ("b", 8.0), ("c", 9.0), ("z", 5.0)]
    again = upserted_table(upserted_table(current, latest), latest)
    assert sorted((r.id, r.temp) for r in again.collect()) == got


def test_rowtime_range(spark):
    df = _readings(spark, [(1, "a", 0, 1.0), (2, "a", 2, 1.0)], clock_is_ts=False)
    df = df.withColumn("ts", F.when(F.col("seq") == 2, F.lit(253402300800)).otherwise(F.col("ts")))
    got = {r.seq: r.rt for r in tables.table_rowtime(df, print_schema=False).collect()}
    assert got[2] is None and got[1] is not None


def test_event_times_beyond_milliseconds_in_64_bits(spark):
    # made-up readings, one at the largest 64-bit second
    far = 2**63 - 1
    r = spark.createDataFrame([(1, "a", 100, 1.0), (2, "a", far, 2.0), (3, "a", 105, 3.0)],
                              "seq long, id string, ts long, temperature double")
    assert [x["class"] for x in lateness.lateness_classes(r).orderBy("seq").collect()] == ["on_time", "on_time", "too_late"]
    assert [tuple(x) for x in lateness.watermark_ascending(r).orderBy("seq").collect()] == [
        (1, "a", None, False), (2, "a", 99_999, False), (3, "a", None, True)]
    assert {x.fire_ms for x in alerts.event_timers(r).collect()} == {110_000, None, 115_000}
    assert {x.window_end for x in windows.coldest_per_window(r).collect()} == {105, 120, None}


def test_timestamps_at_both_ends_of_64_bits(spark):
    low, high = -2**63, 2**63 - 1
    r = _readings(spark, [(i, "a", ts, 1.0 + i) for i, ts in enumerate([low, high, 0, 30, high, low])], clock_is_ts=False)
    segments = state.keyed_reduce_reset(r).orderBy("seq").collect()
    assert [(x.segment, x.seg_max) for x in segments] == [(1, 1.0), (2, 2.0), (3, 3.0), (3, 4.0), (4, 5.0), (5, 6.0)]
    sessions = {(x.session_start, x.session_end, x["count"]) for x in windows.session_window_count(r).collect()}
    assert sessions == {(low, low + 60, 2), (0, 90, 2), (high, None, 2)}
    sliding = windows.sliding_window_avg(r).collect()
    assert sum(x["count"] for x in sliding if x.window_start is None) == 2 and sum(x["count"] for x in sliding) == 14


@pytest.mark.parametrize("falls", [0.0, 0.02, 0.4])
def test_rising_alerts_of_one_hot_sensor_in_many_chunks(spark, falls):
    # made-up readings: one sensor with nearly all rows, which falls rarely or never
    rng, rows, clock = random.Random(4), [], 0
    temps = {"hot": 0.0, "x": 0.0}
    for seq in range(2000):
        clock += rng.choice([0, 0, 1, 1, 2, 5, 11, 40])
        key = "x" if rng.random() < 0.03 else "hot"
        temps[key] += -1.0 if rng.random() < falls else rng.choice([0.0, 1.0])
        rows.append((seq, key, clock, temps[key]))
    want, state_of = [], {}
    for _, key, at, t in rows:
        last, pending = state_of.get(key, (5e-324, None))
        if pending is not None and pending < at:
            want.append((key, pending))
            pending = None
        if t > last and pending is None:
            pending = at + 10
        elif t < last:
            pending = None
        state_of[key] = (t, pending)
    want += [(key, pending) for key, (_, pending) in state_of.items() if pending is not None]
    r = _readings(spark, rows)
    for rows_per_chunk in (40, 400):
        cut = chunks(r, "seq", "id", rows_per_chunk)
        assert "hot" in cut.hot and r.filter(cut.hot_rows(["id"])).select(cut.number).distinct().count() > 4
        got = alerts.rising_alerts(r, 10, chunking=cut).collect()
        assert sorted((x.id, int(x.alert_time.timestamp())) for x in got) == sorted(want)


def test_alerts_within_a_minute_are_one_incident(spark):
    # made-up alerts in seconds: a gap of exactly 60 s joins, one of 61 s parts
    rows = [("a", t * 1_000_000, kind) for t, kind in [(0, "jump"), (0, "limit"), (60, "rising"), (121, "jump")]] + [("b", 5, "limit")]
    found = alerts.incidents(spark.createDataFrame(rows, "id string, at long, kind string")).collect()
    assert sorted((r.id, r.ended_at - r.started_at, r.jump_alerts, r.limit_alerts, r.rising_alerts) for r in found) == [
        ("a", timedelta(0), 1, 0, 0), ("a", timedelta(seconds=60), 1, 1, 1), ("b", timedelta(0), 0, 1, 0)]


def test_setting_history_ignores_what_changes_nothing(spark):
    nan = float("nan")
    ops = [("remove", None), ("put", nan), ("put", nan), ("put", None), ("reset", 5.0), ("put", None), ("put", 0.0), ("put", -0.0), ("remove", None),
           ("remove", None), ("put", 0.0)]
    log = spark.createDataFrame([(i, EPOCH + timedelta(seconds=i), "a", op, "gain", v) for i, (op, v) in enumerate(ops)],
                                "seq long, set_at timestamp, id string, op string, name string, value double")
    found = state.setting_history(log).selectExpr("seq", "value", "unix_seconds(valid_from) as a", "unix_seconds(valid_to) as b").orderBy("seq")
    assert repr([tuple(r) for r in found.collect()]) == repr([(1, nan, 1, 3), (3, None, 3, 6), (6, 0.0, 6, 8), (10, 0.0, 10, None)])


def test_watermark_delays_agree_with_the_classes(spark):
    times = [1000, 1006, 1003, 1007, 1001, 1066, 1004, 1067, 1002, 2**63 - 1, -2**63]
    r = _readings(spark, [(i, "k", t, 1.0) for i, t in enumerate(times)], clock_is_ts=False)
    costs = {int(x.delay_s): (x.readings, x.on_time, x.too_late) for x in lateness.watermark_delays(r).collect()}
    assert sum(n for n, _, _ in costs.values()) == len(times) and costs[max(costs)][1:] == (len(times), 0) and max(costs) > 2**63
    for delay, (_, on_time, too_late) in costs.items():
        if delay < 2**31:
            classes = [x["class"] for x in lateness.lateness_classes(r, delay_ms=delay * 1000).collect()]
            assert (classes.count("on_time"), classes.count("too_late")) == (on_time, too_late)


def test_word_index_joins_spellings_but_not_accents(spark):
    # made-up lines: sigmas, a dotted capital I, a combining mark, digits and other scripts
    lines = [("f", 2, "\u039f\u03a3 \u03bf\u03c3, X1-x1"), ("f", 1, "x1 \u0130"), ("g", 7, "e\u0301 e \u00e9 \u4e2d\u6587!"), ("g", 8, " -- ")]
    found = aggregates.word_index(spark.createDataFrame(lines, "file string, line_no int, line string")).collect()
    assert {(r.word, r.file): (r.n, r.lines) for r in found} == {
        ("\u03bf\u03c3", "f"): (2, [2]), ("x1", "f"): (3, [1, 2]), ("i", "f"): (1, [1]), ("e\u0301", "g"): (1, [7]), ("e", "g"): (1, [7]),
        ("\u00e9", "g"): (1, [7]), ("\u4e2d\u6587", "g"): (1, [7])}
