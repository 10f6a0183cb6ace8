"""Streams equal their batch forms, across micro-batches and restarts."""

from __future__ import annotations

import os
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import same_multiset, spark_rows
from sensorflow.operators import aggregates, alerts, state
from sensorflow.plans import tables
from sensorflow.sinks.files import UpdatingResultError, write_csv_lines
from sensorflow.sources.readings import quarantine, readings
from sensorflow.sources.tables import load, read_table
from sensorflow.streaming import jobs
from sensorflow.streaming.stateful import PIECES, RISES, RisingAlert, counted_words, jump_pieces, rising_pieces


def _split(src: str, dst: str, order: str, parts: int) -> list[str]:
    """Write ``parts`` Parquet files of ``src`` cut by ``order`` into ``dst``; return their paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(dst, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def base(test_data):
    return os.path.join(test_data, "sf0.001")


def _same(df_a, df_b):
    _, a = spark_rows(df_a)
    _, b = spark_rows(df_b)
    ok, msg = same_multiset(a, b)
    assert ok, msg


def test_resumable_jump_alert_survives_restarts(spark, base, scratch):
    src = os.path.join(scratch, "in")
    paths = _split(os.path.join(base, "reading_lines.parquet"), os.path.join(scratch, "all"), "seq", 3)
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for path in paths:  # one file arrives, the job runs to the end and stops, then restarts
        os.link(path, os.path.join(src, os.path.basename(path)))
        q = jobs.start_resumable_jump_alert(spark, src, out, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    got = spark.read.schema(jobs.JUMP_ALERT_SCHEMA).parquet(out)
    want = alerts.jump_alerts(readings(load(spark, base, "reading_lines")), 10.0)
    _same(got, want)


def test_jump_alert_needs_checkpoint(spark, base, scratch):
    with pytest.raises(ValueError):
        jobs.start_resumable_jump_alert(spark, os.path.join(base, "reading_lines.parquet"), scratch, None)


def test_word_count_stream_equals_batch(spark, base, scratch):
    src = os.path.join(scratch, "text")
    _split(os.path.join(base, "text_lines.parquet"), src, "line_id", 3)
    q = jobs.start_word_count(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    got = spark.read.schema("word string, n long").parquet(os.path.join(scratch, "out"))
    _same(got, aggregates.running_word_count(load(spark, base, "text_lines")))


def test_count_avg_stream_equals_batch(spark, base, scratch):
    src = os.path.join(scratch, "in")
    _split(os.path.join(base, "reading_lines.parquet"), src, "seq", 4)
    stream = jobs.reading_stream(spark, src, max_files_per_trigger=1)
    q = jobs.start_count_avg(spark, stream, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    got = jobs.latest_counts(spark, os.path.join(scratch, "out"))
    _same(got, tables.table_count_avg(readings(load(spark, base, "reading_lines"))))


def test_view_append_stream(spark, base, scratch):
    src = os.path.join(scratch, "in")
    _split(os.path.join(base, "reading_lines.parquet"), src, "seq", 2)
    q = jobs.start_view_append(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    got = spark.read.schema("seq long, id string, temperature double").parquet(os.path.join(scratch, "out"))
    _same(got, tables.select_where(readings(load(spark, base, "reading_lines")), "sensor_1"))


def test_ingest_stream_splits_every_line_once(spark, base, scratch):
    src = os.path.join(scratch, "in")
    _split(os.path.join(base, "reading_lines.parquet"), src, "seq", 3)
    good, bad = os.path.join(scratch, "readings"), os.path.join(scratch, "quarantine")
    q = jobs.start_ingest_lines(spark, src, good, bad, os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    lines = load(spark, base, "reading_lines")
    got_good = spark.read.parquet(good).drop("batch")
    got_bad = spark.read.parquet(bad).drop("batch")
    assert got_good.count() + got_bad.count() == lines.count()
    _same(got_good, readings(lines))
    _same(got_bad, quarantine(lines))


def test_keyed_counts_stream_across_restart(spark, base, scratch):
    src = os.path.join(scratch, "in")
    paths = _split(os.path.join(base, "reading_lines.parquet"), os.path.join(scratch, "all"), "seq", 2)
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    bout, bckpt = os.path.join(scratch, "bout"), os.path.join(scratch, "bckpt")
    for path in paths:
        os.link(path, os.path.join(src, os.path.basename(path)))
        stream = jobs.reading_stream(spark, src)
        q1 = jobs.keyed_running_count_stream(stream).writeStream.format("parquet") \
            .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out)
        q2 = jobs.bucket_running_count_stream(stream, 1).writeStream.format("parquet") \
            .option("checkpointLocation", bckpt).trigger(availableNow=True).start(bout)
        q1.awaitTermination()
        q2.awaitTermination()
    r = readings(load(spark, base, "reading_lines"))
    _same(spark.read.schema("seq long, id string, n long").parquet(out), state.keyed_running_count(r))
    _same(spark.read.schema("seq long, bucket int, n long").parquet(bout), state.bucket_running_count(r))


def test_changelog_stream_equals_batch(spark, base, scratch):
    src = os.path.join(scratch, "in")
    _split(os.path.join(base, "reading_lines.parquet"), src, "seq", 3)
    stream = jobs.reading_stream(spark, src, max_files_per_trigger=1)
    out = os.path.join(scratch, "out")
    q = jobs.count_avg_changelog_stream(stream).writeStream.format("parquet") \
        .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start(out)
    q.awaitTermination()
    got = spark.read.schema("seq long, is_add boolean, id string, cnt long, avgTemp double").parquet(out)
    _same(got, aggregates.count_avg_changelog(readings(load(spark, base, "reading_lines"))))


def test_csv_sink_rejects_updating_results(spark, base, scratch):
    src = os.path.join(scratch, "in")
    _split(os.path.join(base, "reading_lines.parquet"), src, "seq", 1)
    per_id = jobs.reading_stream(spark, src).groupBy("id").agg(F.avg("temperature").alias("temperature"))
    with pytest.raises(UpdatingResultError):
        write_csv_lines(per_id, os.path.join(scratch, "out"), ["id", "temperature"], ("temperature",),
                        checkpoint=os.path.join(scratch, "ckpt"))
    rows = read_table(spark, os.path.join(base, "reading_lines.parquet"), "reading_lines").count()
    assert rows > 0


def _run_files(spark, paths, src, build, out, ckpt, schema):
    """Feed ``paths`` one by one into ``src``, restarting the query after each."""
    os.makedirs(src, exist_ok=True)
    for path in paths:
        os.link(path, os.path.join(src, os.path.basename(path)))
        stream = jobs.reading_stream(spark, src, max_files_per_trigger=1)
        q = build(stream).writeStream.format("parquet").option("checkpointLocation", ckpt) \
            .trigger(availableNow=True).start(out)
        q.awaitTermination()
    return spark.read.schema(schema).parquet(out)


def test_history_and_count_window_streams(spark, base, scratch):
    paths = _split(os.path.join(base, "reading_lines.parquet"), os.path.join(scratch, "all"), "seq", 3)
    r = readings(load(spark, base, "reading_lines"))
    got = _run_files(spark, paths, os.path.join(scratch, "in1"), lambda s: jobs.keyed_history_stream(s, 3),
                     os.path.join(scratch, "o1"), os.path.join(scratch, "c1"),
                     "seq long, id string, history array<double>")
    _same(got, state.keyed_history(r, 3))
    got = _run_files(spark, paths, os.path.join(scratch, "in2"), jobs.count_window_average_stream,
                     os.path.join(scratch, "o2"), os.path.join(scratch, "c2"),
                     "id string, n long, seq long, avg_temp double")
    from sensorflow.operators import windows
    _same(got, windows.count_window_average(r))


def test_rising_alert_stream_with_timers(spark, base, scratch):
    import pyarrow as pa

    paths = _split(os.path.join(base, "reading_lines.parquet"), os.path.join(scratch, "all"), "seq", 2)
    table = pq.read_table(os.path.join(base, "reading_lines.parquet"))
    last_seq = pc.max(table["seq"]).as_py()
    last_at = pc.max(table["arrived_at"]).as_py()
    # two made-up sentinel lines a day later move the watermark past every pending deadline
    for i in (1, 2):
        sentinel = pa.table({"seq": [last_seq + i], "line": [f"sentinel,0,{i}.0"]})
        sentinel = sentinel.append_column("arrived_at", pa.array([last_at + timedelta(days=1, seconds=i)],
                                                                 type=table.schema.field("arrived_at").type))
        path = os.path.join(scratch, "all", f"part-9{i}.parquet")
        pq.write_table(sentinel.select(["seq", "arrived_at", "line"]), path)
        paths.append(path)
    got = _run_files(spark, paths, os.path.join(scratch, "in"), jobs.rising_alert_stream,
                     os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                     "id string, alert_time timestamp, interval_s int")
    _same(got, alerts.rising_alerts(readings(load(spark, base, "reading_lines")), 10))


def test_keyed_process_stream_equals_batch(spark, base, scratch):
    import pyarrow as pa

    from sensorflow.operators import custom

    paths = _split(os.path.join(base, "reading_lines.parquet"), os.path.join(scratch, "all"), "seq", 2)
    table = pq.read_table(os.path.join(base, "reading_lines.parquet"))
    last_seq, last_at = pc.max(table["seq"]).as_py(), pc.max(table["arrived_at"]).as_py()
    # two made-up sentinel lines a day later move the watermark past every pending timer
    for i in (1, 2):
        sentinel = pa.table({"seq": [last_seq + i],
                             "arrived_at": pa.array([last_at + timedelta(days=1, seconds=i)],
                                                    type=table.schema.field("arrived_at").type),
                             "line": [f"sentinel,0,{i}.0"]})
        path = os.path.join(scratch, "all", f"part-9{i}.parquet")
        pq.write_table(sentinel, path)
        paths.append(path)
    schema = "id string, kind string, at timestamp, value long"
    got = _run_files(spark, paths, os.path.join(scratch, "in"),
                     lambda s: jobs.keyed_process_stream(s.select("seq", "id", "arrived_at"), "id", "seq",
                                                         "arrived_at", custom.DeadlineEcho, schema),
                     os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), schema)
    want = custom.run_keyed_process(readings(load(spark, base, "reading_lines")).select("seq", "id", "arrived_at"),
                                    "id", "seq", "arrived_at", custom.DeadlineEcho, schema)
    got = got.filter("id <> 'sentinel' OR kind = 'timer'").filter("id <> 'sentinel'")
    _same(got, want)


@pytest.mark.parametrize("files", [9, 4, 1])
def test_event_time_streams_whatever_the_batches(spark, scratch, files, monkeypatch):
    from datetime import datetime, timezone
    from sensorflow.operators import lateness
    from sensorflow.streaming import event_time

    monkeypatch.setattr(event_time, "SNAPSHOT_EVERY", 2)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    # made-up readings: one late twice for its window, one too late, windows of another sensor, one far ahead at the end
    times = [("k", 1000), ("j", 1006), ("k", 1003), ("k", 1022), ("k", 1001), ("k", 1002), ("k", 1090), ("j", 1004), ("k", 1091)]
    lines = pa.table({"seq": range(1, 10), "line": [f"{s},{t},{'NaN' if i == 8 else 20.5 - i}" for i, (s, t) in enumerate(times)],
                      "arrived_at": pa.array([epoch + timedelta(seconds=2000 + i) for i in range(9)], type=pa.timestamp("us", tz="UTC"))})
    src, out, size = os.path.join(scratch, "in"), os.path.join(scratch, "out"), -(-9 // files)
    os.makedirs(src)
    for i in range(files):
        path = os.path.join(src, f"part-{i:03d}.parquet")
        pq.write_table(lines.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))  # streams take files by modification time
        if i % 2 or i == files - 1:  # stops and starts again
            stream = jobs.reading_stream(spark, src, max_files_per_trigger=1)
            event_time.start_coldest_windows(stream, out, os.path.join(scratch, "ckpt")).awaitTermination()
            event_time.start_late_rows(stream, out + "2", os.path.join(scratch, "ckpt2")).awaitTermination()
    batch = readings(spark.read.schema("seq long, arrived_at timestamp, line string").parquet(src)).persist()
    for folder in (out, out + "2"):
        _same(event_time.late_rows(spark, folder).drop("window_start"), lateness.late_rows(batch))
    assert [r.seq for r in event_time.late_rows(spark, out).collect()] == [8]
    _same(event_time.final_windows(spark, out), lateness.coldest_final(batch).drop("window_end"))
    open_windows = "window_start = 1080"  # fires only at the end of the input
    _same(event_time.emissions(spark, out), lateness.coldest_with_lateness(batch).drop("window_end").filter(f"not {open_windows}"))


def test_open_windows_are_written_when_touched_and_old_ones_removed(spark, scratch, monkeypatch):
    from datetime import datetime, timezone
    from sensorflow.operators import lateness
    from sensorflow.streaming import event_time

    monkeypatch.setattr(event_time, "SNAPSHOT_EVERY", 4)
    # made-up readings: one sensor per file, all in one window that stays open
    rows = [(i, datetime(2026, 1, 1, tzinfo=timezone.utc), f"s{i}", 1000 + i, float(i)) for i in range(7)]
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    for i, (seq, at, key, ts, t) in enumerate(rows):
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.table({"seq": [seq], "line": [f"{key},{ts},{t}"], "arrived_at": pa.array([at])}), path)
        os.utime(path, (1000 + i, 1000 + i))
    stream = jobs.reading_stream(spark, src, max_files_per_trigger=1)
    event_time.start_coldest_windows(stream, out, os.path.join(scratch, "ckpt")).awaitTermination()
    written = spark.read.parquet(f"{out}/open").groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in written} == {4: 5, 5: 1, 6: 1}
    assert sorted(os.listdir(f"{out}/clock"))[-2:] == ["batch=5", "batch=6"] and len(os.listdir(f"{out}/clock")) == 2
    batch = readings(spark.read.schema("seq long, arrived_at timestamp, line string").parquet(src))
    _same(event_time.final_windows(spark, out), lateness.coldest_final(batch).drop("window_end"))


def test_settings_map_stream(spark, base, scratch):
    src = os.path.join(scratch, "in")
    paths = _split(os.path.join(base, "sensor_settings.parquet"), os.path.join(scratch, "all"), "seq", 3)
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for path in paths:
        os.link(path, os.path.join(src, os.path.basename(path)))
        log = spark.readStream.schema("seq long, set_at timestamp, id string, op string, name string, value double") \
            .option("maxFilesPerTrigger", 1).parquet(src)
        q = jobs.settings_map_stream(log).writeStream.format("parquet").option("checkpointLocation", ckpt) \
            .trigger(availableNow=True).start(out)
        q.awaitTermination()
    emitted = spark.read.schema("id string, seq long, settings map<string,double>").parquet(out)
    latest = emitted.groupBy("id").agg(F.max_by("settings", "seq").alias("settings"))
    _same(latest, state.keyed_map_state(load(spark, base, "sensor_settings")))


def test_jump_alert_stops_on_older_rows(spark, scratch):
    from datetime import datetime, timezone

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    for i, seq in enumerate([2, 1]):  # made-up readings of one sensor, the newer one first
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.table({"seq": [seq], "line": [f"k,{seq},{seq}.5"],
                                 "arrived_at": pa.array([datetime(2026, 1, 1, tzinfo=timezone.utc)])}), path)
        os.utime(path, (1000 + i, 1000 + i))
    q = jobs.start_resumable_jump_alert(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                                        max_files_per_trigger=1)
    with pytest.raises(Exception, match="out of order"):
        q.awaitTermination()


def test_jumps_of_a_hot_sensor_are_found_in_several_tasks(spark):
    # made-up readings, nearly all of one sensor, handed to the function of each task as ranges of the arrival order
    rng = random.Random(1)
    rows = [(seq, "x" if seq % 50 == 0 else "hot", float(rng.randint(0, 30))) for seq in range(600)]
    want, last = [], {}
    for seq, key, t in rows:
        if key in last and abs(t - last[key]) >= 10:
            want.append((seq, key, last[key], t))
        last[key] = t
    schema = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("temperature", pa.float64())])
    inside, ranges = [], []
    for at in range(0, 600, 100):
        part = rng.sample(rows[at:at + 100], 100)
        for piece in jump_pieces(10.0)(iter([pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in part], schema)])):
            inside += [r for r in piece.to_pylist() if r["inside"]]
            ranges += [r for r in piece.to_pylist() if not r["inside"]]
    assert len(ranges) == 12  # two sensors in six ranges: all that reaches the state
    between, ends = [], {}
    for r in ranges:
        if r["id"] in ends and abs(r["temp"] - ends[r["id"]]) >= 10:
            between.append((r["seq"], r["id"], ends[r["id"]], r["temp"]))
        ends[r["id"]] = r["end_temp"]
    assert sorted([(r["seq"], r["id"], r["last_temp"], r["temp"]) for r in inside] + between) == want


def _made_up_readings(spark):
    """Made-up readings: every fourth of one hot sensor, the others of 500 sensors in turn."""
    key = F.expr("if(id % 4 = 0, 'hot', concat('s', id % 500))")
    return spark.range(0, 20_000, 1, 4).select(F.col("id").alias("seq"), key.alias("id"), (F.col("id") * 7 % 31).cast("double").alias("temperature"))


@pytest.fixture()
def all_tasks(spark):
    """Shuffles of tables keep all their tasks, as those of stateful streams do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_few_ranges_of_a_sensor_reach_the_state_of_the_jump_alert(spark, all_tasks):
    pieces = jobs.sensor_ranges(_made_up_readings(spark)).mapInArrow(jump_pieces(10.0), PIECES)
    ranges = {r["id"]: r["count"] for r in pieces.filter("not inside").groupBy("id").count().collect()}
    assert ranges["hot"] > 1 and len(ranges) == 376  # 375 sensors have numbers that 4 does not divide
    assert sum(ranges.values()) < len(ranges) + all_tasks


def test_few_ranges_of_a_sensor_reach_the_state_of_the_rising_alert(spark, all_tasks):
    timed = _made_up_readings(spark).withColumn("at", F.col("seq") * 1_000_000)
    ranges = {r["id"]: r["count"] for r in jobs.sensor_ranges(timed).mapInArrow(rising_pieces(10_000_000), RISES).groupBy("id").count().collect()}
    assert ranges["hot"] > 1 and len(ranges) == 376 and sum(ranges.values()) < len(ranges) + all_tasks


class _Handle:
    """Stands in for the state store of one key: a value and its timers."""

    def __init__(self):
        self.value, self.timers = None, set()

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def registerTimer(self, ms):
        self.timers.add(ms)

    def deleteTimer(self, ms):
        self.timers.remove(ms)


@pytest.mark.parametrize("falls", [0.0, 0.03, 0.4])
def test_rising_alerts_of_ranges_equal_those_of_single_readings(falls):
    rng, schema = random.Random(2), pa.schema([("seq", pa.int64()), ("id", pa.string()), ("at", pa.int64()), ("temperature", pa.float64())])
    for _ in range(150):
        # made-up readings of one sensor that falls now and then or never, with pauses, equal values and a few that are no number
        rows, at, t = [], 0, 20.0
        for seq in range(80):
            at += rng.choice([0, 1, 2, 5, 10, 11, 25]) if rng.random() < 0.5 else 1
            t += -3.0 if rng.random() < falls else rng.choice([0.0, 1.0])
            rows.append((seq, "k", at, float("nan") if rng.random() < 0.02 else t))
        want, last, pending = [], 5e-324, None
        for _, _, now, t in rows:
            if pending is not None and pending < now:
                want.append(pending)
                pending = None
            if t > last and pending is None:
                pending = now + 10
            elif t < last:
                pending = None
            last = t

        handle, alert, got = _Handle(), RisingAlert(), []
        alert.interval_us = 10
        alert.init(handle)
        cuts = [0, *sorted(rng.sample(range(1, 80), 5)), 80]
        pieces = []
        for low, high in zip(cuts, cuts[1:]):
            part = [dict(zip(schema.names, r)) for r in rng.sample(rows[low:high], high - low)]
            pieces += [r for b in rising_pieces(10)(iter([pa.RecordBatch.from_pylist(part, schema)])) for r in b.to_pylist()]
        for batch in (pieces[:3], pieces[3:4], pieces[4:]):  # three micro-batches
            got += [at for r in alert.handleInputRows(("k",), iter(batch[::-1]), None) for at in r["fired"]]
        assert got == want and handle.value[1] == pending and len(handle.timers) == (pending is not None)


def test_word_counts_are_taken_before_the_shuffle():
    words = pa.RecordBatch.from_pydict({"word": ["a"] * 5000 + ["b", ""]})
    assert [b.to_pydict() for b in counted_words(iter([words]))] == [{"word": ["a", "b", ""], "k": [5000, 1, 1]}]
