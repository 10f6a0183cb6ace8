"""Operators that run caller-supplied Python code.

They use Arrow-batched execution (``mapInArrow``, ``applyInArrow``) and keep
Spark in charge of partitioning and shuffles:

* ``map_with_setup``: per-task set-up and tear-down around a batch mapper.
* ``aggregate_with``: an accumulator (create, add, merge, result).  Each task
  pre-aggregates its own rows per key in bounded memory, then the partial accumulators
  are sorted and merged per key, so a hot key is never gathered in one place.
* ``apply_to_windows``: all rows of each (key, window) handed to caller code.
* ``reduce_with``: an ordered fold per key emitting every step.  For an
  associative function the key's sequence is cut into bounded chunks folded
  in parallel and joined with the fold of all earlier chunks.
* ``run_keyed_process``: caller code with keyed state and timers, replayed
  per key in order over a batch table.

Results are built as Arrow arrays from Python values, so a NaN stays a NaN
and ``None`` is a null (a pandas round trip would turn NaN into null).
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from functools import reduce
from itertools import groupby, islice
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..plans.ordered import CHUNK, Chunks, chunks


def _schema(schema) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch from row tuples in the order of ``schema``."""
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)],
                                      schema=schema)


def _frame_batch(frame: pd.DataFrame, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch from a pandas frame, keeping float NaN as NaN."""
    arrays = []
    for f in schema:
        col = frame[f.name]
        values = col.to_numpy() if pa.types.is_floating(f.type) else col.tolist()
        arrays.append(pa.array(values, type=f.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _rows(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple]:
    cols = [batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names]
    return zip(*cols)


# --------------------------------------------------------------------------
# per-task set-up and tear-down


def map_with_setup(df: DataFrame, fn: Callable[[pd.DataFrame, Any, int], pd.DataFrame], schema,
                   setup: Callable[[int], Any] | None = None,
                   teardown: Callable[[Any, int], None] | None = None) -> DataFrame:
    """Map pandas batches with ``fn(batch, resource, task_index)``.

    ``setup(task_index)`` runs once before a task's first batch and its result
    is passed to every call; ``teardown(resource, task_index)`` runs once after
    the last batch, also when the task fails.
    """
    arrow_schema = to_arrow_schema(_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        resource = setup(task) if setup else None
        try:
            for batch in batches:
                yield _frame_batch(fn(batch.to_pandas(), resource, task), arrow_schema)
        finally:
            if teardown:
                teardown(resource, task)

    return df.mapInArrow(run, schema=schema)


def task_index_map(readings: DataFrame, setup=None, teardown=None) -> DataFrame:
    """seq, id and ``task``, the index of the task that mapped the reading."""

    def fn(batch: pd.DataFrame, resource, task: int) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "id": batch["id"], "task": task})

    return map_with_setup(readings.select("seq", "id"), fn, "seq long, id string, task int", setup, teardown)


# --------------------------------------------------------------------------
# accumulators


class Accumulator(Protocol):
    """Incremental aggregate: ``create() -> acc``, ``add(acc, row) -> acc``,
    ``merge(a, b) -> acc`` and ``result(acc) -> tuple`` of the result columns.

    An accumulator may also offer ``partials(frame, keys)``, yielding
    ``(key tuple, acc)`` for a whole pandas batch at once (vectorised), or
    ``add_frame(acc, frame) -> acc`` to fold one key's rows of a batch; they
    are then used instead of ``add`` row by row.
    """

    def create(self) -> Any: ...

    def add(self, acc: Any, row: dict) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> tuple: ...


# partial accumulators that a task holds before it passes them on, and merged ones
MOST_PARTIALS = 50_000


def aggregate_with(df: DataFrame, keys: list[str], accumulator: Accumulator, result_schema, most_partials: int = MOST_PARTIALS) -> DataFrame:
    """Per key, fold rows into ``accumulator`` and emit the keys and its result.

    Partial accumulators are built inside each task, without a shuffle of rows.  A task that holds ``most_partials``
    of them passes them on and starts anew, so its memory does not grow with the number of keys.
    Partials are shuffled by key and sorted, and merged one key after another.
    """
    result_schema = _schema(result_schema)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_acc", T.BinaryType())])
    out_schema = T.StructType([*key_fields, *result_schema.fields])
    partial_arrow, out_arrow = to_arrow_schema(partial_schema), to_arrow_schema(out_schema)

    add_frame = getattr(accumulator, "add_frame", None)
    batch_partials = getattr(accumulator, "partials", None)

    def folded(batch: pa.RecordBatch, accs: dict) -> None:
        """Add the rows of ``batch`` to the accumulators of their keys."""
        if batch_partials is not None:
            for k, part in batch_partials(batch.to_pandas(), keys):
                accs[k] = accumulator.merge(accs[k], part) if k in accs else part
        elif add_frame is not None:
            for k, group in batch.to_pandas().groupby(keys, sort=False, dropna=False):
                k = k if isinstance(k, tuple) else (k,)
                accs[k] = add_frame(accs[k] if k in accs else accumulator.create(), group)
        else:
            for row in batch.to_pylist():
                k = tuple(row[c] for c in keys)
                accs[k] = accumulator.add(accs[k] if k in accs else accumulator.create(), row)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            folded(batch, accs)
            if len(accs) >= most_partials:
                yield _batch([(*k, pickle.dumps(a)) for k, a in accs.items()], partial_arrow)
                accs = {}
        if accs:
            yield _batch([(*k, pickle.dumps(a)) for k, a in accs.items()], partial_arrow)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _rows(batch, [*keys, "_acc"]))
        done: list = []
        # a NaN differs from itself, so keys are told apart by their text
        for _, own in groupby(rows, key=lambda row: repr(row[:-1])):
            first = next(own)
            acc = reduce(accumulator.merge, (pickle.loads(row[-1]) for row in own), pickle.loads(first[-1]))
            done.append((*first[:-1], *accumulator.result(acc)))
            if len(done) >= most_partials:
                yield _batch(done, out_arrow)
                done = []
        if done:
            yield _batch(done, out_arrow)

    partials = df.mapInArrow(partial, schema=partial_schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, schema=out_schema)


class MeanAccumulator:
    """(count, sum) of a column; result (count, mean)."""

    def __init__(self, column: str = "temperature"):
        self.column = column

    def create(self):
        return (0, 0.0)

    def add(self, acc, row):
        return (acc[0] + 1, acc[1] + row[self.column])

    def add_frame(self, acc, frame):
        values = frame[self.column].to_numpy(dtype="float64")
        return (acc[0] + len(values), acc[1] + float(values.sum()))

    def partials(self, frame, keys):
        """(count, sum) per key of a whole batch; a NaN makes the sum NaN."""
        values = frame[self.column].astype("float64")
        grouped = frame.assign(_v=values, _nan=values.isna()).groupby(keys, sort=False, dropna=False)
        stats = grouped.agg(n=("_v", "size"), total=("_v", "sum"), nan=("_nan", "any"))
        for k, n, total, nan in zip(stats.index, stats["n"], stats["total"], stats["nan"]):
            yield (k if isinstance(k, tuple) else (k,)), (int(n), math.nan if nan else float(total))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return (acc[0], acc[1] / acc[0] if acc[0] else None)


# --------------------------------------------------------------------------
# whole-window functions


def apply_to_windows(df: DataFrame, keys: list[str], fn: Callable[[tuple, pd.DataFrame], Iterable], schema,
                     order: str | None = "seq") -> DataFrame:
    """Hand all rows of each group of ``keys`` (for example id and window) to
    ``fn(key, rows)``, rows sorted by ``order``; emit whatever it returns (a
    pandas DataFrame or an iterable of row tuples in the order of ``schema``).

    Rows are shuffled by the keys and sorted within each task, then every
    task walks its groups in one pass; a group that spans two Arrow batches
    is carried over to the next one.
    """
    schema = _schema(schema)
    arrow_schema = to_arrow_schema(schema)
    sort_cols = [*keys, order] if order else list(keys)
    ordered = df.repartition(*keys).sortWithinPartitions(*sort_cols)

    def emit(parts: list) -> list[pa.RecordBatch]:
        rows: list = []
        batches = []
        for part in parts:
            if isinstance(part, pd.DataFrame):
                batches.append(_frame_batch(part, arrow_schema))
            else:
                rows.extend(part)
        if rows:
            batches.append(_batch(rows, arrow_schema))
        return batches

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            frame = batch.to_pandas()
            if carry is not None:
                frame = pd.concat([carry, frame], ignore_index=True)
            key_frame = frame[keys]
            is_last = (key_frame == pd.Series(tuple(key_frame.iloc[-1]), index=keys)).all(axis=1)
            carry, done = frame[is_last], frame[~is_last]
            outs = [fn(k if isinstance(k, tuple) else (k,), g.reset_index(drop=True))
                    for k, g in done.groupby(keys, sort=False, dropna=False)]
            if outs:
                yield from emit(outs)
        if carry is not None and len(carry):
            yield from emit([fn(tuple(carry[keys].iloc[0]), carry.reset_index(drop=True))])

    return ordered.mapInArrow(run, schema=schema)


# --------------------------------------------------------------------------
# ordered folds


def reduce_with(df: DataFrame, key: str, order: str, value_cols: list[str],
                fn: Callable[[tuple, tuple], tuple], associative: bool = True,
                rows_per_chunk: int | None = None, chunking: Chunks | None = None) -> DataFrame:
    """Fold each key's rows in ``order`` with ``fn(folded, current) -> folded``
    over the tuple of ``value_cols``; emit (order, key, *value_cols) holding the
    folded value after every row.

    With ``associative=True`` the sequence is cut into chunks folded in
    parallel; each chunk's result is then ``fn(fold of earlier chunks,
    local fold)``.  Otherwise each key is folded in one task.
    """
    value_fields = [df.schema[c] for c in value_cols]
    chunk_expr = F.lit(0).cast("long")
    if associative:
        cut = chunking or chunks(df, order, key, rows_per_chunk)
        chunk_expr = F.when(cut.hot_rows([key]), cut.number).otherwise(chunk_expr)
    d = df.select(order, key, *value_cols).withColumn(CHUNK, chunk_expr)
    d = d.repartition(key, CHUNK).sortWithinPartitions(key, CHUNK, order)
    local_schema = T.StructType([df.schema[order], df.schema[key], T.StructField(CHUNK, T.LongType()),
                                 *value_fields, T.StructField("_last", T.BooleanType())])
    local_arrow = to_arrow_schema(local_schema)

    def local_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows arrive sorted by (key, chunk, order); a row is emitted once the
        # next one shows whether it closed its (key, chunk) group
        current, acc, pending = None, None, None
        for batch in batches:
            out_rows = []
            for row in _rows(batch, [order, key, CHUNK, *value_cols]):
                group, values = (row[1], row[2]), tuple(row[3:])
                if group != current:
                    if pending is not None:
                        pending[-1] = True
                        out_rows.append(pending)
                    current, acc = group, values
                else:
                    acc = fn(acc, values)
                    out_rows.append(pending)
                pending = [row[0], row[1], row[2], *acc, False]
            if out_rows:
                yield _batch(out_rows, local_arrow)
        if pending is not None:
            pending[-1] = True
            yield _batch([pending], local_arrow)

    local = d.mapInArrow(local_fold, schema=local_schema)
    if not associative:
        return local.select(order, key, *value_cols)

    carry_schema = T.StructType([df.schema[key], T.StructField(CHUNK, T.LongType()),
                                 *[T.StructField(f"_c_{f.name}", f.dataType) for f in value_fields]])
    carry_arrow = to_arrow_schema(carry_schema)

    def carry(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*[table.column(c).to_pylist() for c in [key, CHUNK, *value_cols]]), key=lambda r: r[1])
        out, acc = [], None
        for row in rows:
            if acc is not None:
                out.append((row[0], row[1], *acc))
            values = tuple(row[2:])
            acc = values if acc is None else fn(acc, values)
        return pa.Table.from_batches([_batch(out, carry_arrow)])

    totals = local.filter("_last").select(key, CHUNK, *value_cols)
    carries = totals.groupBy(key).applyInArrow(carry, schema=carry_schema)
    joined = local.join(carries, [key, CHUNK], "left")
    out_schema = T.StructType([df.schema[order], df.schema[key], *value_fields])
    out_arrow = to_arrow_schema(out_schema)
    n_values = len(value_cols)
    carry_cols = [f"_c_{c}" for c in value_cols]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in _rows(batch, [order, key, *value_cols, *carry_cols]):
                values = tuple(row[2:2 + n_values])
                before = tuple(row[2 + n_values:])
                if any(v is not None for v in before):
                    values = fn(before, values)
                rows.append((row[0], row[1], *values))
            yield _batch(rows, out_arrow)

    return joined.select(order, key, *value_cols, *carry_cols).mapInArrow(finish, schema=out_schema)


def _nan_last_max(a: float, b: float) -> float:
    """Greater of two doubles, NaN ranking above every number."""
    if math.isnan(a) or math.isnan(b):
        return math.nan
    return a if a >= b else b


def max_temperature_newest_ts(folded: tuple, current: tuple) -> tuple:
    """Fold of (ts, temperature): newest ts, highest temperature so far."""
    return (current[0], _nan_last_max(folded[1], current[1]))


# --------------------------------------------------------------------------
# keyed process functions with state and timers


class KeyedContext:
    """What a keyed process function sees: the key, its state dict, the
    current row's time and a timer service."""

    def __init__(self, key):
        self.key = key
        self.state: dict = {}
        self.time = None
        self._timers: list = []
        self._registered: set = set()

    def register_timer(self, when) -> None:
        """Register a timer; one per key and instant."""
        if when not in self._registered:
            self._registered.add(when)
            heapq.heappush(self._timers, when)

    def delete_timer(self, when) -> None:
        self._registered.discard(when)

    def _due(self, before) -> Iterable:
        while self._timers and (before is None or self._timers[0] < before):
            when = heapq.heappop(self._timers)
            if when in self._registered:
                self._registered.discard(when)
                yield when


class KeyedProcess(Protocol):
    """``process(row, ctx)`` and ``on_timer(when, ctx)`` yield output tuples."""

    def process(self, row: dict, ctx: KeyedContext) -> Iterable[tuple]: ...

    def on_timer(self, when, ctx: KeyedContext) -> Iterable[tuple]: ...


MOST_OUTPUTS = 10_000  # rows that a keyed process puts out before they are passed on


def replay(batches: Iterable[pa.RecordBatch], key: str, clock: str, make_process: Callable[[], KeyedProcess],
           schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Outputs of a process function per key, over rows that are sorted by key and order."""

    def outputs() -> Iterator[tuple]:
        proc = ctx = None

        def fire(before) -> Iterator[tuple]:
            for when in ctx._due(before):
                ctx.time = when
                yield from proc.on_timer(when, ctx)

        for batch in batches:
            for row in batch.to_pylist():
                k = row[key]
                if ctx is None or k != ctx.key and (k == k or ctx.key == ctx.key):  # a NaN differs from itself
                    if ctx is not None:
                        yield from fire(None)
                    proc, ctx = make_process(), KeyedContext(k)
                yield from fire(row[clock])
                ctx.time = row[clock]
                yield from proc.process(row, ctx)
        if ctx is not None:
            yield from fire(None)

    found = outputs()
    while rows := list(islice(found, MOST_OUTPUTS)):
        yield _batch(rows, schema)


def run_keyed_process(df: DataFrame, key: str, order: str, clock: str, make_process: Callable[[], KeyedProcess],
                      schema) -> DataFrame:
    """Replay each key's rows in ``order`` through a fresh process function.

    Before each row, timers earlier than the row's ``clock`` fire in time
    order; a timer at exactly the row's time fires after it.  Timers still
    pending at the end of the input fire.  A key's rows run in one task, as
    keyed state requires, but pass through it one batch after another.
    """
    schema = _schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return replay(batches, key, clock, make_process, arrow_schema)

    return df.repartition(key).sortWithinPartitions(key, order).mapInArrow(run, schema=schema)


class DeadlineEcho:
    """Example process function: for every reading emit ('reading', its
    clock, id length) and set a timer one second later; each timer emits
    ('timer', fire time, number of readings so far)."""

    def process(self, row, ctx):
        ctx.state["n"] = ctx.state.get("n", 0) + 1
        deadline = row["arrived_at"] + timedelta(seconds=1)
        ctx.state["deadline"] = deadline
        ctx.register_timer(deadline)
        yield (ctx.key, "reading", row["arrived_at"], len(ctx.key))

    def on_timer(self, when, ctx):
        yield (ctx.key, "timer", when, ctx.state.get("n", 0))
