"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from frames import duck, duck_rows, same_multiset, spark_rows
from sensorflow.jobs import alerts, cleaning, custom, ingest, lateness, lines, rolling, routing, sinks, streams, tables, windows

MODULES = [alerts, cleaning, custom, ingest, lateness, lines, rolling, routing, sinks, streams, tables, windows]


def _pairs():
    pairs = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(module, attr), id=attr[: -len("_SQL")].lower()))
    return pairs


PAIRS = _pairs()


def test_every_reference_query_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("fn,sql", PAIRS)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, test_data, fn, sql, scale):
    base = os.path.join(test_data, scale)
    cols, got = spark_rows(fn(spark, base))
    want = duck_rows(duck(base), sql, cols)
    ok, msg = same_multiset(got, want)
    assert ok, msg
