"""Scalar functions: splitting, UTF-16 lengths, double text and the line rule."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from frames import plan_text, runs_python

from sensorflow.functions.parse import reading_struct
from sensorflow.functions.text import java_double_text, split_dropping_trailing, utf16_length


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_split_drops_trailing_empty_pieces(spark):
    df = _one_col(spark, ["a  b  ", " a", "", "  ", "a b", "x\tb c\r"])
    got = [r[0] for r in df.select(split_dropping_trailing("v", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a", "b"], ["x\tb", "c\r"]]


def test_split_fields_with_commas(spark):
    df = _one_col(spark, ["a,,b,,", ",,,", "", ",a", "a,b\n,,"])
    got = [r[0] for r in df.select(split_dropping_trailing("v", ",")).collect()]
    assert got == [["a", "", "b"], [], [""], ["", "a"], ["a", "b\n"]]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = _one_col(spark, ["abc", "a\U0001F600b", "﻿x", "", "é"])
    assert [r[0] for r in df.select(utf16_length("v")).collect()] == [3, 4, 2, 0, 1]


def test_java_double_text(spark):
    values = [30.0, 1e7, 1e-4, 0.001, 123456.789, 35.8, 9999999.0, float("nan"), float("inf"),
              float("-inf"), -0.0, 1e22, 2e23, 12345678.9, -2.5e-5, None]
    want = ["30.0", "1.0E7", "1.0E-4", "0.001", "123456.789", "35.8", "9999999.0", "NaN", "Infinity",
            "-Infinity", "-0.0", "1.0E22", "2.0E23", "1.23456789E7", "-2.5E-5", None]
    df = _one_col(spark, values, "double")
    assert [r[0] for r in df.select(java_double_text("v")).collect()] == want


def _parse(spark, lines):
    df = _one_col(spark, lines)
    return [r[0] for r in df.select(reading_struct("v")).collect()]


def test_line_rule_accepts_and_rejects(spark):
    rows = _parse(spark, [
        "a,1,2.0,x",            # extra fields are ignored
        "a,1",                  # too few fields
        "a,z,2",                # ts not a number
        "sensor_1,123,20.5,,",  # trailing empty fields dropped
        "sensor_1 ,123, 20.5\r",  # id kept as written, temperature trimmed
        "s,+5,-1e2",
        "s,1.0,3",              # decimal ts
        "s, 1,3",               # white space in ts
        "s,1,−3.0",        # unicode minus
        "s,1,NaN",
        "s,1,.5",
        "s,99999999999999999999,1",  # ts beyond 64 bits
        "s,1,n/a",
        "",
        ",,,",
        ",1,2",                 # empty id is an id
    ])
    assert rows[0] == ("a", 1, 2.0)
    assert rows[1] is None and rows[2] is None
    assert rows[3] == ("sensor_1", 123, 20.5)
    assert rows[4] == ("sensor_1 ", 123, 20.5)
    assert rows[5] == ("s", 5, -100.0)
    assert rows[6] is None and rows[7] is None and rows[8] is None
    assert rows[9][0] == "s" and math.isnan(rows[9][2])
    assert rows[10] == ("s", 1, 0.5)
    assert rows[11] is None and rows[12] is None and rows[13] is None and rows[14] is None
    assert rows[15] == ("", 1, 2.0)


def test_parse_is_native(spark):
    df = _one_col(spark, ["a,1,2"]).select(reading_struct("v").alias("r"))
    plan = plan_text(df)
    assert not runs_python(plan)
    assert df.select(F.col("r.id")).first()[0] == "a"
