"""Writing jobs: every output from one read, side outputs and CSV text."""

from __future__ import annotations

import os

from frames import same_multiset, spark_rows
from sensorflow.jobs import outputs
from sensorflow.operators import lateness, routing, windows
from sensorflow.sources.readings import readings
from sensorflow.sources.tables import load


def _lines(test_data):
    return os.path.join(test_data, "sf0.001", "reading_lines.parquet")


def _r(spark, test_data):
    return readings(load(spark, os.path.join(test_data, "sf0.001"), "reading_lines"))


def _same(a, b):
    ok, msg = same_multiset(spark_rows(a)[1], spark_rows(b)[1])
    assert ok, msg


def test_branches_partition_the_readings(spark, test_data, scratch):
    out = os.path.join(scratch, "branches")
    outputs.write_branches(spark, _lines(test_data), out)
    assert sorted(d for d in os.listdir(out) if d.startswith("branch=")) == ["branch=lowTemp", "branch=main"]
    got = spark.read.parquet(out).select("seq", "id", "ts", "temperature", "branch")
    _same(got, routing.side_output(_r(spark, test_data)))


def test_labels(spark, test_data, scratch):
    out = os.path.join(scratch, "labels")
    outputs.write_labels(spark, _lines(test_data), out)
    got = spark.read.parquet(out)
    assert got.filter("label = 'all'").count() == _r(spark, test_data).count()
    assert got.count() == 2 * _r(spark, test_data).count()


def test_lateness_main_and_side_output(spark, test_data, scratch):
    main, side = os.path.join(scratch, "main"), os.path.join(scratch, "side")
    outputs.write_coldest_with_lateness(spark, _lines(test_data), main, side)
    r = _r(spark, test_data)
    _same(spark.read.parquet(main), lateness.coldest_with_lateness(r))
    _same(spark.read.parquet(side), lateness.late_rows(r))


def test_window_sums_have_an_empty_late_output(spark, test_data, scratch):
    main, late = os.path.join(scratch, "main"), os.path.join(scratch, "late")
    outputs.write_window_sums(spark, _lines(test_data), main, late)
    _same(spark.read.parquet(main), windows.window_sum_first(_r(spark, test_data)))
    assert spark.read.parquet(late).count() == 0


def test_export_csv_lines(spark, test_data, scratch):
    out = os.path.join(scratch, "csv")
    outputs.export_csv(spark, _lines(test_data), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    want = [r for r in _r(spark, test_data).collect() if r.id == "sensor_6"]
    assert len(lines) == len(want) and all(line.startswith("sensor_6,") for line in lines)
