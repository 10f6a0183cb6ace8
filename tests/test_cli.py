"""The command line runs batch jobs and writing jobs with caller paths."""

from __future__ import annotations

import os

import pytest

from frames import same_multiset, spark_rows
from sensorflow import cli
from sensorflow.jobs import windows


def test_run_writes_a_batch_job(spark, test_data, scratch):
    base = os.path.join(test_data, "sf0.001")
    out = os.path.join(scratch, "coldest")
    cli.main(["run", "coldest_per_event_window", "--base", base, "--out", out])
    ok, msg = same_multiset(spark_rows(spark.read.parquet(out))[1],
                            spark_rows(windows.coldest_per_event_window(spark, base))[1])
    assert ok, msg


def test_branches_from_the_command_line(spark, test_data, scratch):
    lines = os.path.join(test_data, "sf0.001", "reading_lines.parquet")
    out = os.path.join(scratch, "labels")
    cli.main(["branches", "--lines", lines, "--out", out, "--labels"])
    assert {r.label for r in spark.read.parquet(out).select("label").distinct().collect()} == {"high", "low", "all"}


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.batch_job("no_such_job")
