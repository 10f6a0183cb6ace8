"""Helpers for comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ["reading_lines", "sensor_messages", "text_lines", "sensor_temp", "sensor_settings"]


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if hasattr(v, "asDict"):
        return ("struct", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2:
            return ("map", tuple(sorted((k, _norm(x)) for k, x in v)))
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((str(type(x).__name__), repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}; has {names}"
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def _fix_nulls(rows):
    out = []
    for r in rows:
        out.append(tuple(None if (x is pd.NaT) else x for x in r))
    return out


def same_multiset(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Compare two row lists as multisets, doubles with a relative tolerance."""
    left, right = _fix_nulls(left), _fix_nulls(right)
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y):
            return False, f"first difference at sorted row {i}: {x} vs {y}"
    return True, ""


def plan_text(df) -> str:
    """The formatted physical plan of ``df`` as printed by ``explain``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_OPERATORS = ("EvalPython", "InPandas", "InArrow", "PythonUDF")


def runs_python(plan: str) -> bool:
    """Whether a physical plan evaluates Python code per row or per batch."""
    return any(op in plan for op in PYTHON_OPERATORS)
