"""Cleaned readings against a plain walk, in one chunk and in many, and the ranks of proposed limits."""

from __future__ import annotations

import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from sensorflow.jobs.cleaning import alarm_limit_proposals, clean_readings
from sensorflow.operators import cleaning
from sensorflow.plans.ordered import chunks

FIELDS = "seq long, id string, ts long, temperature double"


@pytest.mark.parametrize("rows_per_chunk", [3, 1000])
def test_false_temperatures_become_the_median_of_five(spark, rows_per_chunk):
    # made-up readings: spellings of one sensor, repeats, single and double outliers, both ends of 64 bits
    rng = random.Random(6)
    rows = [(seq, rng.choice(["Hot", " hot", "\ufeffhot\u3000", "hot", "x"]), rng.choice([rng.randint(0, 60), -2**63, 2**63 - 1] if seq % 9 == 0
             else [rng.randint(0, 60)]), rng.choice([20.0, 21.0, 22.0, 20.0, 55.0])) for seq in range(150)]
    rows += [(200, "one", 5, 99.0), (201, "x", 7, float("nan")), (202, "x", 7, float("inf"))]
    once: dict = {}
    for seq, key, ts, t in rows[:-2]:
        once.setdefault((key.strip("\ufeff\u3000 ").lower(), ts, t), seq)
    want = []
    for key in {k for k, _, _ in once}:
        own = sorted((ts, seq, t) for (k, ts, t), seq in once.items() if k == key)
        for i, (ts, seq, t) in enumerate(own):
            median = statistics.median(r[2] for r in own[i - 2:i + 3]) if 2 <= i < len(own) - 2 else t
            want.append((seq, key, ts, t, median if abs(t - median) >= 10 else t))
    r = spark.createDataFrame(rows, FIELDS)
    cut = chunks(r.withColumn("id", cleaning.clean_id("id")), "ts", "id", rows_per_chunk)
    assert sorted(map(tuple, cleaning.clean_readings(r, chunking=cut).collect())) == sorted(want)


def test_proposed_limits_have_the_right_ranks(spark, test_data):
    base = os.path.join(test_data, "sf0.001")
    limits = alarm_limit_proposals(spark, base).withColumnRenamed("id", "_id")
    joined = clean_readings(spark, base).join(limits, F.col("id") == F.col("_id"))
    t, n = F.col("temperature"), F.max("readings")
    ranks = joined.groupBy("id").agg(*[(F.count_if(c) / n).alias(name) for name, c in {
        "below_low": t < F.col("alarm_low"), "to_low": t <= F.col("alarm_low"), "below_high": t < F.col("alarm_high"),
        "to_high": t <= F.col("alarm_high")}.items()], (F.count(F.lit(1)) == n).alias("whole"))
    right = "whole and below_low <= 0.011 and to_low >= 0.009 and below_high <= 0.991 and to_high >= 0.989"
    assert ranks.count() == limits.count() > 0 and ranks.filter(f"not ({right})").count() == 0
