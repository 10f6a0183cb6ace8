"""Writers with stand-in clients, caller-code operators and the generator."""

from __future__ import annotations

import math
import os
import statistics
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from frames import same_multiset, spark_rows
from sensorflow.jobs.sinks import documents, latest_temp_entries
from sensorflow.operators import aggregates, custom, windows
from sensorflow.sinks.files import UpdatingResultError, read_csv_lines, write_csv_lines
from sensorflow.sinks.jdbc import start_upserts, upsert_statements
from sensorflow.sinks.stores import write_documents, write_hash
from sensorflow.sinks.topic import write_topic
from sensorflow.sources.collection import from_collection, number_in_order
from sensorflow.sources.generator import generate_readings
from sensorflow.sources.readings import readings
from sensorflow.sources.tables import load

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _base(test_data):
    return os.path.join(test_data, "sf0.001")


class FileClient:
    """Stand-in for a hash or index client: appends what it receives to a
    file, so executors in other processes can report to the test."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            for k, v in mapping.items():
                f.write(f"{name}\t{k}\t{v}\n")

    def bulk(self, actions):
        with open(self.path, "a") as f:
            for a in actions:
                f.write(f"{a['_index']}\t{a['_type']}\t{a['_id']}\t{a['_source']['temp']}\n")


def test_hash_writer_is_idempotent(spark, test_data, scratch):
    entries = latest_temp_entries(readings(load(spark, _base(test_data), "reading_lines")))
    log = os.path.join(scratch, "hash.log")
    for _ in range(2):  # a re-run sets the same fields to the same values
        write_hash(entries, "sensor_temp", lambda: FileClient(log), batch_size=7)
    final = {}
    for line in open(log):
        name, field, value = line.rstrip("\n").split("\t")
        assert name == "sensor_temp"
        final[field] = value
    assert final == {r.field: r.value for r in entries.collect()}


def test_document_writer_uses_ids(spark, test_data, scratch):
    docs = documents(readings(load(spark, _base(test_data), "reading_lines")))
    log = os.path.join(scratch, "docs.log")
    write_documents(docs, "sensor", "readingdata", lambda: FileClient(log), batch_size=50)
    write_documents(docs, "sensor", "readingdata", lambda: FileClient(log), batch_size=50)
    ids = [line.split("\t")[2] for line in open(log)]
    assert len(set(ids)) == docs.count() and len(ids) == 2 * docs.count()


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("sensor_6", 15.4), ("sensor_6", 1e7), ("sensor_6", float("nan")),
                                ("sensor_6", 1e-4)], "id string, temperature double")
    out = os.path.join(scratch, "csv")
    write_csv_lines(df, out, ["id", "temperature"], doubles=("temperature",))
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == ["sensor_6,1.0E-4", "sensor_6,1.0E7", "sensor_6,15.4", "sensor_6,NaN"]
    ok, msg = same_multiset(spark_rows(read_csv_lines(spark, out, "id string, temperature double"))[1],
                            spark_rows(df)[1])
    assert ok, msg


def test_upsert_statements_update_then_insert():
    stmts = upsert_statements("sensor_temp", "sensor_temp_stage")
    assert stmts[0].startswith("UPDATE sensor_temp SET temp")
    assert stmts[1].startswith("INSERT INTO sensor_temp (id, temp)") and "NOT EXISTS" in stmts[1]


def test_aggregate_with_matches_builtin(spark, test_data):
    r = readings(load(spark, _base(test_data), "reading_lines"))
    w = r.withColumn("window_start", windows.processing_window()["start"]).select("id", "window_start",
                                                                                    "temperature")
    got = custom.aggregate_with(w, ["id", "window_start"], custom.MeanAccumulator(), "count long, avg_temp double")
    want = w.groupBy("id", "window_start").agg(F.count("*").alias("count"), F.avg("temperature").alias("avg_temp"))
    ok, msg = same_multiset(spark_rows(got)[1], spark_rows(want.select(*got.columns))[1])
    assert ok, msg


def test_reduce_with_chunks_equals_one_pass(spark, test_data):
    r = readings(load(spark, _base(test_data), "reading_lines"))
    chunked = custom.reduce_with(r, "id", "seq", ["ts", "temperature"], custom.max_temperature_newest_ts,
                                 rows_per_chunk=97)
    single = custom.reduce_with(r, "id", "seq", ["ts", "temperature"], custom.max_temperature_newest_ts,
                                associative=False)
    want = aggregates.rolling_reduce_reading(r).select("seq", "id", "ts", F.col("max_temperature").alias("temperature"))
    for got in (chunked, single):
        ok, msg = same_multiset(spark_rows(got)[1], spark_rows(want)[1])
        assert ok, msg


def test_window_function_sees_whole_sorted_windows(spark):
    rows = [(i, "a" if i % 3 else "b", EPOCH + timedelta(seconds=i), float(i)) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "seq long, id string, arrived_at timestamp, temperature double")
    df = df.withColumn("window_start", windows.processing_window()["start"]).repartition(5)

    def summary(key, frame):
        assert list(frame["seq"]) == sorted(frame["seq"])
        return [(key[0], key[1], int(frame["seq"].iloc[0]), len(frame), float(frame["temperature"].sum()))]

    got = custom.apply_to_windows(df, ["id", "window_start"], summary,
                                  "id string, window_start timestamp, first long, n long, total double")
    want = df.groupBy("id", "window_start").agg(F.min("seq").alias("first"), F.count("*").alias("n"),
                                                F.sum("temperature").alias("total"))
    ok, msg = same_multiset(spark_rows(got)[1], spark_rows(want.select(*got.columns))[1])
    assert ok, msg


def test_setup_and_teardown_once_per_task(spark, scratch):
    marks = os.path.join(scratch, "marks")
    os.makedirs(marks)

    def setup(task):
        open(os.path.join(marks, f"setup-{task}"), "a").write("x")
        return task

    def teardown(resource, task):
        open(os.path.join(marks, f"teardown-{task}"), "a").write("x")

    df = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("seq"), F.lit("a").alias("id"))
    got = custom.task_index_map(df, setup, teardown).collect()
    assert {r.task for r in got} == {0, 1, 2, 3} and len(got) == 1000
    for name in os.listdir(marks):
        assert open(os.path.join(marks, name)).read() == "x"
    assert len(os.listdir(marks)) == 8


def test_keyed_process_timers(spark):
    rows = [(1, "a", EPOCH + timedelta(seconds=0)), (2, "a", EPOCH + timedelta(milliseconds=500)),
            (3, "a", EPOCH + timedelta(seconds=3)), (4, "b", EPOCH)]
    df = spark.createDataFrame(rows, "seq long, id string, arrived_at timestamp")
    got = custom.run_keyed_process(df, "id", "seq", "arrived_at", custom.DeadlineEcho,
                                   "id string, kind string, at timestamp, value long").collect()
    timers = sorted((r.id, r.at.timestamp(), r.value) for r in got if r.kind == "timer")
    assert timers == [("a", 1.0, 2), ("a", 1.5, 2), ("a", 4.0, 3), ("b", 1.0, 1)]


def test_keyed_process_holds_no_sensor_whole():
    """Results of a sensor leave before all of its readings have come."""
    schema = pa.schema([("id", pa.string()), ("kind", pa.string()), ("at", pa.timestamp("us", "UTC")), ("value", pa.int64())])
    read = []

    def batches():
        for i in range(20):
            read.append(i)
            times = [EPOCH + timedelta(seconds=2 * (1000 * i + k)) for k in range(1000)]
            yield pa.table({"id": ["a"] * 1000, "arrived_at": pa.array(times, pa.timestamp("us", "UTC"))}).to_batches()[0]

    found = custom.replay(batches(), "id", "arrived_at", custom.DeadlineEcho, schema)
    first = next(found)
    assert len(read) < 10
    assert first.num_rows + sum(b.num_rows for b in found) == 40_000


def test_collections(spark):
    df = from_collection(spark, [("a", 1, 2.0), ("a", 1, 2.0), ("b", 3, 4.0)])
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [(1, "a", 1, 2.0), (2, "a", 1, 2.0), (3, "b", 3, 4.0)]
    assert [r.value for r in from_collection(spark, [8, 3, 3, 50]).orderBy("seq").collect()] == [8, 3, 3, 50]
    assert from_collection(spark, []).count() == 0
    for bad in ([("a", None, 1.0)], [None]):
        try:
            from_collection(spark, bad)
        except ValueError:
            pass
        else:
            raise AssertionError("a null element must be rejected")
    big = spark.range(0, 500).select((F.col("id") * 7).alias("seq"), F.lit("a").alias("id"))
    numbered = number_in_order(big, "seq", chunking=None)
    assert sorted(r.seq for r in numbered.collect()) == list(range(1, 501))


def test_generator_is_reproducible_and_normal(spark):
    sensors = spark.createDataFrame([(f"sensor_{i}",) for i in range(1, 21)], "id string")
    df = generate_readings(sensors, 6000, 1_000_000, seed=3)
    again = generate_readings(sensors, 6000, 1_000_000, seed=3)
    assert df.count() == 120_000
    steps = df.select("id", "tick", "temperature").toPandas().sort_values(["id", "tick"])
    diffs = steps.groupby("id")["temperature"].diff().dropna()
    assert abs(statistics.fmean(diffs)) < 0.02 and abs(statistics.pstdev(diffs) - 1) < 0.02
    starts = steps[steps.tick == 1]["temperature"]
    assert 20 < statistics.fmean(starts) < 100
    a = {(r.id, r.tick): r.temperature for r in df.filter("tick % 997 = 0").collect()}
    b = {(r.id, r.tick): r.temperature for r in again.filter("tick % 997 = 0").collect()}
    assert a == b and all(math.isfinite(v) for v in a.values())
    first = df.filter("tick = 1").first()
    assert first.ts == 1_000_000


def test_text_and_csv_sources(spark, scratch):
    from sensorflow.sources.tables import read_csv_table, read_line_stream, read_text_file

    # made-up files of readings and words for the readers
    text = os.path.join(scratch, "hello.txt")
    with open(text, "w") as f:
        f.write("hello world\nhello  you\n\n")
    assert [r.value for r in read_text_file(spark, text).collect()] == ["hello world", "hello  you", ""]
    csv = os.path.join(scratch, "sensor.csv")
    with open(csv, "w") as f:
        f.write("sensor_4,1777852900,21.5\nsensor_9,1777852907,-3.0\n")
    table = read_csv_table(spark, csv, view="sensor_csv")
    assert spark.sql("SELECT temp FROM sensor_csv WHERE id = 'sensor_9'").first().temp == -3.0
    assert table.count() == 2
    stream = read_line_stream(spark, os.path.dirname(text))
    assert stream.isStreaming and stream.columns == ["value"]


def test_topic_csv_table(spark):
    from sensorflow.sources.readings import topic_csv_table

    msgs = spark.createDataFrame([("sensor", 0, 5, None, None, bytearray(b"sensor_6,12,15.4"))],
                                 "topic string, partition int, offset long, timestamp timestamp, key binary, "
                                 "value binary")
    row = topic_csv_table(msgs).first()
    assert (row.id, row.timestamp, row.temp, row.offset) == ("sensor_6", 12, 15.4, 5)


def test_accumulators_flush_when_full(spark):
    # made-up readings: more keys than a task may hold, NaN and null among them
    nan = float("nan")
    rows = [(k, float(v)) for v in range(3) for k in [*map(float, range(40)), nan, None]]
    df = spark.createDataFrame(rows, "k double, temperature double").repartition(3)

    class Plain:
        """The mean, one row at a time."""
        create, add = (lambda self: (0, 0.0)), (lambda self, acc, row: (acc[0] + 1, acc[1] + row["temperature"]))
        merge, result = (lambda self, a, b: (a[0] + b[0], a[1] + b[1])), (lambda self, acc: (acc[0], acc[1] / acc[0]))

    got = custom.aggregate_with(df, ["k"], Plain(), "n long, mean double", most_partials=5).collect()
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr((k, 3, 1.0)) for k in [*map(float, range(40)), nan, None])


def test_batch_aggregates_are_refused_where_only_new_rows_can_go(spark, scratch):
    df = spark.createDataFrame([("a", 1.0)], "id string, temperature double")
    per_id = df.groupBy("id").agg(F.avg("temperature").alias("temperature"))
    for refused in (per_id, per_id.filter("temperature > 0").withColumn("value", F.col("id"))):
        with pytest.raises(UpdatingResultError):
            write_csv_lines(refused, os.path.join(scratch, "csv"), ["id", "temperature"])
        with pytest.raises(UpdatingResultError):
            write_topic(refused.withColumn("value", F.col("id")), "no-broker:1", "sinktest")
    closed = df.withColumn("at", F.timestamp_seconds(F.lit(7))).groupBy("id", F.window("at", "5 seconds")).count()
    write_csv_lines(closed, os.path.join(scratch, "closed"), ["id", "count"])
    assert [r.value for r in spark.read.text(os.path.join(scratch, "closed")).collect()] == ["a,1"]


def test_upsert_stream_applies_each_batch_once(spark, scratch):
    con, log = duckdb.connect(), []
    con.execute("CREATE TABLE sensor_temp (id VARCHAR, temp DOUBLE); CREATE TABLE applied_batches (job VARCHAR, batch BIGINT)")
    con.execute("INSERT INTO sensor_temp VALUES ('a', 1), ('a', 2), ('z', NULL)")

    def stage(df, table):
        rows = [tuple(r) for r in df.collect()]
        con.execute(f"CREATE OR REPLACE TABLE {table} (id VARCHAR, temp DOUBLE)")
        con.executemany(f"INSERT INTO {table} VALUES (?, ?)", rows)

    def execute(statements):
        log.append(statements)
        con.begin()
        for statement in statements:
            con.execute(statement)
        con.commit()

    # made-up readings in two batches; the stream stops and starts again between them
    src = os.path.join(scratch, "in")
    for i, rows in enumerate([[(1, "a", 5.0), (2, "b", 6.0)], [(4, "a", 8.0), (3, "a", 7.0), (5, "c", 9.0)]]):
        spark.createDataFrame(rows, "seq long, id string, temperature double").coalesce(1).write.mode("append").parquet(src)
        latest = spark.readStream.schema("seq long, id string, temperature double").parquet(src).groupBy("id").agg(
            F.max_by("temperature", "seq").alias("temp"))
        start_upserts(latest, stage, execute, os.path.join(scratch, "checkpoint"), "lines", available_now=True).awaitTermination()
    want = [("a", 8.0), ("a", 8.0), ("b", 6.0), ("c", 9.0), ("z", None)]
    assert con.execute("FROM sensor_temp ORDER BY ALL").fetchall() == want and len(log) == 2

    # somebody changes the table, then the last batch comes again
    con.execute("UPDATE sensor_temp SET temp = 0 WHERE id = 'b'; DELETE FROM sensor_temp WHERE id = 'c'")
    changed = con.execute("FROM sensor_temp ORDER BY ALL").fetchall()
    execute(log[-1])
    assert con.execute("FROM sensor_temp ORDER BY ALL").fetchall() == changed
    assert con.execute("FROM applied_batches").fetchall() == [("lines", 1)]
