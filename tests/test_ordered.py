"""The chunked ordered scan equals a sequential fold, whatever the chunking."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import plan_text, runs_python

from sensorflow.plans.ordered import History, Prefix, chunks, ordered_scan, segment_scan


def _sequential(rows, k):
    """Per key in seq order: count, sum, max, exclusive max and the previous k values."""
    state = {}
    out = {}
    for seq, key, v in sorted(rows, key=lambda r: r[0]):
        s = state.setdefault(key, {"n": 0, "sum": 0.0, "max": None, "hist": []})
        before_max = s["max"]
        s["n"] += 1
        s["sum"] += v
        s["max"] = v if s["max"] is None or v > s["max"] else s["max"]
        out[seq] = (s["n"], s["sum"], s["max"], before_max, list(s["hist"][-k:]))
        s["hist"].append(v)
    return out


def _scan(spark, rows, rows_per_chunk, k):
    df = spark.createDataFrame(rows, "seq long, id string, v double")
    scanned = ordered_scan(df, ["id"], "seq", prefix={
        "n": Prefix("count"), "s": Prefix("sum", "v"), "m": Prefix("max", "v"),
        "mb": Prefix("max", "v", inclusive=False)}, history={"h": History("v", k)},
        rows_per_chunk=rows_per_chunk)
    return {r["seq"]: (r["n"], r["s"], r["m"], r["mb"], list(r["h"])) for r in scanned.collect()}


def _check(got, want):
    assert got.keys() == want.keys()
    for seq, (n, s, m, mb, h) in want.items():
        g = got[seq]
        assert g[0] == n and math.isclose(g[1], s, rel_tol=1e-9, abs_tol=1e-9)
        assert g[2] == m and g[3] == mb and g[4] == h


@pytest.mark.parametrize("rows_per_chunk", [1, 3, 17, 10_000])
def test_scan_matches_sequential_fold(spark, rows_per_chunk):
    rng = random.Random(7)
    # made-up readings: one hot key with most rows, a few cold keys, gaps in seq
    rows, seq = [], 0
    for _ in range(300):
        seq += rng.randint(1, 40)
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 5)}"
        rows.append((seq, key, float(rng.randint(-50, 50))))
    _check(_scan(spark, rows, rows_per_chunk, 4), _sequential(rows, 4))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=40),
       st.integers(1, 12), st.integers(1, 5))
def test_scan_property(spark, items, rows_per_chunk, k):
    rows = [(i * 3 + 1, key, float(v)) for i, (key, v) in enumerate(items)]
    _check(_scan(spark, rows, rows_per_chunk, k), _sequential(rows, k))


def test_global_scan_without_keys(spark):
    df = spark.range(1, 101).select(F.col("id").alias("seq"), (F.col("id") % 7).cast("double").alias("v"))
    scanned = ordered_scan(df, [], "seq", prefix={"n": Prefix("count"), "m": Prefix("max", "v", inclusive=False)},
                           rows_per_chunk=9)
    got = {r["seq"]: (r["n"], r["m"]) for r in scanned.collect()}
    assert got[1] == (1, None) and got[100] == (100, 6.0) and got[5] == (5, 4.0)


def test_chunking_bounds_rows_per_chunk(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "seq")
    sizes = [r[1] for r in df.groupBy(chunks(df, "seq", rows_per_chunk=100).number.alias("c")).count().collect()]
    assert len(sizes) in (10, 11) and max(sizes) <= 100 and sum(sizes) == 1000


def test_multi_chunk_plan_shuffles_by_key_and_chunk(spark):
    df = spark.createDataFrame([(i, "hot" if i % 3 else "x", float(i)) for i in range(60)],
                               "seq long, id string, v double")
    scanned = ordered_scan(df, ["id"], "seq", prefix={"n": Prefix("count")}, rows_per_chunk=10)
    plan = plan_text(scanned)
    assert "_chunk" in plan and not runs_python(plan)


def test_one_odd_value_leaves_chunks_bounded(spark):
    df = spark.range(0, 1000).selectExpr("if(id = 7, 9223372036854775807, id) as seq")
    sizes = [r[1] for r in df.groupBy(chunks(df, "seq", rows_per_chunk=100).number.alias("c")).count().collect()]
    assert len(sizes) <= 12 and max(sizes) <= 101 and sum(sizes) == 1000


def test_only_hot_keys_are_cut(spark):
    # 100,000 keys with one row each beside one with a third of all rows
    df = spark.range(0, 150_000).selectExpr("id as seq", "if(id % 3 = 0, 'hot', concat('k', id)) as id")
    cut = chunks(df, "seq", "id")
    assert cut.hot == ("hot",)
    summary = df.filter(cut.hot_rows(["id"])).groupBy("id", cut.number).count().collect()
    assert 8 <= len(summary) <= 20 and max(r["count"] for r in summary) <= 150_000 // 16


@pytest.mark.parametrize("rows_per_chunk", [1, 4, 1000])
def test_segments_match_a_sequential_fold(spark, rows_per_chunk):
    # made-up values: far apart now and then, the ends of 64 bits among them
    rng = random.Random(11)
    far = [-2**63, 2**63 - 1]
    rows = [(i, rng.choice("aaab"), rng.choice(far) if rng.random() < 0.1 else rng.randint(0, 90),
             rng.choice([1.0, 2.0, 3.5, float("nan")] if i % 40 > 35 else [1.0, 2.0, 3.5])) for i in range(200)]
    want, state = [], {}
    for seq, key, v, t in rows:
        before, segment, top = state.get(key, (None, 0, None))
        if before is None or abs(v - before) > 60:
            segment, top = segment + 1, t
        top = top if math.isnan(top) or t <= top else t
        state[key] = (v, segment, top)
        want.append((seq, segment, repr(top)))
    df = spark.createDataFrame(rows, "seq long, id string, v long, t double")

    def apart(a, b):
        return F.coalesce(~F.try_subtract(b, a).between(-60, 60), F.lit(True))

    got = segment_scan(df, "id", "seq", "v", apart, chunks(df, "seq", "id", rows_per_chunk), best="t")
    assert sorted((r.seq, r.segment, repr(r.segment_best)) for r in got.collect()) == want
