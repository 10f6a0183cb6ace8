"""Stateful processors for ``transformWithState`` and ``transformWithStateInPandas``.

Each keeps a small value state per key.  Most emit one output row per input
row, in the key's arrival order.  Within a micro-batch a key's rows are
gathered and sorted by the order column; order across micro-batches comes
from the source (files or offsets are consumed in order).  State lives in
the query's state store and is checkpointed with every batch, so a restarted
query continues where it stopped.
"""

from __future__ import annotations

import pickle
from collections import deque
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frame = pd.concat(list(rows), ignore_index=True)
    return frame.sort_values(order, kind="stable").reset_index(drop=True) if order else frame


class RunningCount(StatefulProcessor):
    """Emit ``out`` columns of each row plus ``n``, the running count of its key.

    ``order`` sorts a key's rows inside a batch; leave it empty when only the
    set of emitted counts matters (for example running word counts).
    """

    def __init__(self, key_col: str, out: list[str], order: list[str] | None = None):
        self.key_col, self.out, self.order = key_col, out, order or []

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = _gather(rows, self.order)
        stored = self.count.get()
        before = stored[0] if stored else 0
        result = pd.DataFrame(index=frame.index)
        for c in self.out:
            result[c] = key[0] if c == self.key_col else frame[c]
        result["n"] = np.arange(before + 1, before + len(frame) + 1, dtype="int64")
        self.count.update((before + len(frame),))
        yield result[[*self.out, "n"]]

    def close(self) -> None:
        pass


def counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, k): the words of each Arrow batch and how often it holds them."""
    for batch in batches:
        counts = batch.column("word").value_counts()
        yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1).cast(pa.int64())], ["word", "k"])


class NumberRanges(StatefulProcessor):
    """Hands out the next numbers of a key to rows that stand for ``k`` occurrences each, as (word, first, last).

    The state is the last number given.  A key has few rows, as occurrences were counted before the shuffle.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.given = handle.getValueState("given", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.given.get()
        given = stored[0] if stored else 0
        for row in rows:
            yield Row(word=key[0], first=given + 1, last=given + row["k"])
            given += row["k"]
        self.given.update((given,))

    def close(self) -> None:
        pass


# what a task tells of a sensor: the jumps inside its range of readings, and the first and last reading of the range
PIECES = "id string, inside boolean, seq long, last_temp double, temp double, end long, end_temp double"


def jump_pieces(threshold: float):
    """A function from a task's readings (seq, id, temperature), one range of the arrival order per sensor, to ``PIECES``."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found).sort_by([("id", "ascending"), ("seq", "ascending")])
        ids, seq, temps = table["id"].combine_chunks(), table["seq"].to_numpy(), table["temperature"].to_numpy()
        codes = ids.dictionary_encode().indices.to_numpy()
        begins = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        before = np.append(np.nan, temps[:-1])
        before[begins] = np.nan
        jumps = np.flatnonzero(np.abs(temps - before) >= threshold)
        ends = np.append(begins[1:], len(codes)) - 1
        rows, last = np.append(jumps, begins), np.append(jumps, ends)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows)), pa.array(np.arange(len(rows)) < len(jumps)), pa.array(seq[rows]), pa.array(before[rows]),
             pa.array(temps[rows]), pa.array(seq[last]), pa.array(temps[last])],
            ["id", "inside", "seq", "last_temp", "temp", "end", "end_temp"])

    return pieces


class JumpAlert(StatefulProcessor):
    """Alert when a key's temperature differs from its previous one by at least ``threshold``.

    Jumps inside a range of readings come ready from ``jump_pieces``; here only the first and last reading of each range are compared with
    their neighbours.  The key's last temperature and its place are the state.  Readings that arrive behind that
    place stop the stream, as they would give false alerts and hide others.  Row based (for ``transformWithState``): most keys
    have one range, and a pandas frame for each would take far longer than the comparison.
    """

    def __init__(self, threshold: float = 10.0):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "temperature double, place long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        ranges = []
        for r in rows:
            if r["inside"]:
                yield Row(seq=r["seq"], id=key[0], last_temp=r["last_temp"], temp=r["temp"])
            else:
                ranges.append((r["seq"], r["temp"], r["end"], r["end_temp"]))
        stored = self.last.get()
        for seq, temp, end, end_temp in sorted(ranges, key=lambda r: r[0]):
            if stored and seq < stored[1]:
                raise ValueError(f"Readings of {key[0]} arrived out of order: seq {seq} after {stored[1]}.")
            if stored and abs(temp - stored[0]) >= self.threshold:
                yield Row(seq=seq, id=key[0], last_temp=stored[0], temp=temp)
            stored = (end_temp, end)
        self.last.update(stored)

    def close(self) -> None:
        pass


class CountAvgChangelog(StatefulProcessor):
    """Per key (cnt, avgTemp) as a changelog: the first row adds, every later
    row retracts the previous result and adds the new one.

    Row based (for ``transformWithState``), so a NaN mean stays NaN rather
    than turning into null in a pandas conversion.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", "cnt long, total double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        ordered = sorted(((r["seq"], r["temperature"]) for r in rows), key=lambda r: r[0])
        stored = self.acc.get()
        cnt, total = stored if stored else (0, 0.0)
        for seq, temp in ordered:
            if cnt:
                yield Row(seq=seq, is_add=False, id=key[0], cnt=cnt, avgTemp=total / cnt)
            cnt, total = cnt + 1, total + temp
            yield Row(seq=seq, is_add=True, id=key[0], cnt=cnt, avgTemp=total / cnt)
        self.acc.update((cnt, total))

    def close(self) -> None:
        pass


class KeyedHistory(StatefulProcessor):
    """Per row, the key's previous ``k`` temperatures, oldest first; the state
    holds at most ``k`` values, so it never grows with the stream."""

    def __init__(self, k: int = 10):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getValueState("recent", "values array<double>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.recent.get()
        recent = list(stored[0]) if stored else []
        for seq, temp in sorted(((r["seq"], r["temperature"]) for r in rows), key=lambda r: r[0]):
            yield Row(seq=seq, id=key[0], history=list(recent))
            recent = (recent + [temp])[-self.k:]
        self.recent.update((recent,))

    def close(self) -> None:
        pass


class CountWindowAverage(StatefulProcessor):
    """On every ``slide``-th row of a key, the mean temperature of its last
    ``size`` rows; the state is the row count and the last ``size - 1`` values."""

    def __init__(self, size: int = 10, slide: int = 2):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.window = handle.getValueState("window", "n long, values array<double>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.window.get()
        n, values = (stored[0], list(stored[1])) if stored else (0, [])
        for seq, temp in sorted(((r["seq"], r["temperature"]) for r in rows), key=lambda r: r[0]):
            n += 1
            values = (values + [temp])[-self.size:]
            if n % self.slide == 0:
                total = 0.0
                for v in values:
                    total += v
                yield Row(id=key[0], n=n, seq=seq, avg_temp=total / len(values))
        self.window.update((n, values[-(self.size - 1):] if self.size > 1 else []))

    def close(self) -> None:
        pass


# what a task tells of a sensor's range of readings, times in microseconds: its first reading; the rises behind it, up to the first fall,
# that may set a deadline; that fall; the deadlines that fire after it and the one then pending; and the last reading
RISES = ("id string, seq long, at long, temp double, rises array<long>, fall long, fired array<long>, pending long, end long, "
         "end_temp double")


def _deadlines(changes, pending: int | None, interval: int, fired: list[int]) -> int | None:
    """The deadline pending after ``changes``, each a time and 1 for a rise, -1 for a fall or 0; those that fire are added to ``fired``."""
    for at, change in changes:
        if pending is not None and pending < at:
            fired.append(pending)
            pending = None
        if change < 0:
            pending = None
        elif change and pending is None:
            pending = at + interval
    return pending


def _setting(rises: list[int], at: int, interval: int) -> list[int]:
    """Those of ``rises`` that may set a deadline, whichever is pending at the reading before them, which arrived ``at``.

    These are the rises within an interval, and then each that is the first after a deadline set by one of these.
    """
    found, deadlines = [], deque([at + interval])
    for rise in rises:
        if rise <= at + interval or deadlines[0] < rise:
            found.append(rise)
            deadlines.append(rise + interval)
            while deadlines[0] < rise:
                deadlines.popleft()
    return found


def rising_pieces(interval: int):
    """A function from a task's readings (seq, id, at, temperature), one range of the arrival order per sensor, to ``RISES``.

    Behind a fall nothing depends on the readings before the range, so deadlines are followed here.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found).sort_by([("id", "ascending"), ("seq", "ascending")])
        ids, at, temps = table["id"].combine_chunks(), table["at"].to_numpy(), table["temperature"].to_numpy()
        codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        begins = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        ends = np.append(begins[1:], len(codes)) - 1
        change = np.append(0, (temps[1:] > temps[:-1]).astype(int) - (temps[1:] < temps[:-1]))
        change[begins] = 0
        places = np.flatnonzero(change)
        cuts = np.searchsorted(places, np.append(begins, len(codes))).tolist()
        columns = [], [], [], []
        for first, last, low, high in zip(at[begins].tolist(), at[ends].tolist(), cuts, cuts[1:]):
            times, changes = at[places[low:high]].tolist(), change[places[low:high]].tolist()
            fall = changes.index(-1) if -1 in changes else len(changes)
            fired = []
            pending = _deadlines(zip(times[fall + 1:], changes[fall + 1:]), None, interval, fired)
            pending = _deadlines([(last, 0)], pending, interval, fired)
            for column, value in zip(columns, (_setting(times[:fall], first, interval), times[fall] if fall < len(times) else None, fired, pending)):
                column.append(value)
        rises, falls, fired, pending = (pa.array(c, t) for c, t in zip(columns, [pa.list_(pa.int64()), pa.int64()] * 2))
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(begins)), table["seq"].combine_chunks().take(pa.array(begins)), pa.array(at[begins]), pa.array(temps[begins]),
             rises, falls, fired, pending, pa.array(at[ends]), pa.array(temps[ends])],
            ["id", "seq", "at", "temp", "rises", "fall", "fired", "pending", "end", "end_temp"])

    return pieces


class RisingAlert(StatefulProcessor):
    """Alert when a key's temperature rises and does not fall within the interval: the ``fired`` deadlines of a key.

    State: the last temperature and the pending deadline (microseconds of the
    arrival clock).  Each reading first fires a pending deadline earlier than its
    own arrival time, then a strict rise with nothing pending sets a deadline, a strict fall cancels it.
    Readings come summed up by ``rising_pieces``; here each range is joined to what was pending before it.  A
    deadline that no later reading reaches fires through an event-time timer once the watermark
    on the arrival clock passes it.  Comparisons with NaN are false.
    """

    def __init__(self, interval_s: int = 10, initial: float = 5e-324):
        self.interval_us = interval_s * 1_000_000
        self.initial = initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rising", "last double, deadline_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.state.get()
        last, timed = (stored[0], stored[1]) if stored else (self.initial, None)
        pending, fired = timed, []
        for r in sorted(rows, key=lambda r: r["seq"]):
            changes = [(r["at"], (r["temp"] > last) - (r["temp"] < last)), *((at, 1) for at in r["rises"])]
            if r["fall"] is None:
                pending = _deadlines([*changes, (r["end"], 0)], pending, self.interval_us, fired)
            else:
                _deadlines([*changes, (r["fall"], -1)], pending, self.interval_us, fired)
                fired += r["fired"]
                pending = r["pending"]
            last = r["end_temp"]
        if pending != timed:
            if timed is not None:
                self.handle.deleteTimer(_timer_ms(timed))
            if pending is not None:
                self.handle.registerTimer(_timer_ms(pending))
        self.state.update((last, pending))
        if fired:
            yield Row(id=key[0], fired=fired)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        stored = self.state.get()
        if stored and stored[1] is not None:
            yield Row(id=key[0], fired=[stored[1]])
            self.state.update((stored[0], None))

    def close(self) -> None:
        pass


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _timer_ms(deadline_us: int) -> int:
    # the first millisecond after the deadline, as a row that arrives right at it still counts
    return deadline_us // 1000 + 1


class KeyedProcessRunner(StatefulProcessor):
    """Runs a caller's keyed process function (``process(row, ctx)``,
    ``on_timer(when, ctx)``, as for ``run_keyed_process``) inside a stream.

    The caller's state dict and pending timers are kept, pickled, in one value
    state.  Before each row, pending timers earlier than the row's clock fire;
    timers no later row reaches fire through event-time timers once the
    watermark on the clock passes them.
    """

    def __init__(self, make_process, key_col: str, order: str, clock: str, names: list[str]):
        self.make_process, self.key_col, self.order, self.clock = make_process, key_col, order, clock
        self.names = names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.saved = handle.getValueState("saved", "blob binary")

    def _context(self, key):
        from ..operators.custom import KeyedContext

        ctx = KeyedContext(key[0])
        stored = self.saved.get()
        if stored:
            ctx.state, timers = pickle.loads(stored[0])
            for when in timers:
                ctx.register_timer(when)
        return ctx

    def _save(self, ctx, before: set) -> None:
        pending = set(ctx._registered)
        for when in before - pending:
            self.handle.deleteTimer(_timer_ms(_micros(when)))
        for when in pending - before:
            self.handle.registerTimer(_timer_ms(_micros(when)))
        self.saved.update((pickle.dumps((ctx.state, sorted(pending))),))

    def _emit(self, outputs) -> Iterator[Row]:
        for out in outputs:
            yield Row(**dict(zip(self.names, out)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        ctx = self._context(key)
        before = set(ctx._registered)
        proc = self.make_process()
        for row in sorted((r.asDict() for r in rows), key=lambda r: r[self.order]):
            for when in ctx._due(row[self.clock]):
                ctx.time = when
                yield from self._emit(proc.on_timer(when, ctx))
            ctx.time = row[self.clock]
            yield from self._emit(proc.process(row, ctx))
        self._save(ctx, before)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        ctx = self._context(key)
        before = set(ctx._registered)
        proc = self.make_process()
        limit = EPOCH + timedelta(milliseconds=expiredTimerInfo.getExpiryTimeInMs())
        for when in ctx._due(limit):
            ctx.time = when
            yield from self._emit(proc.on_timer(when, ctx))
        # fired timers are already gone from Spark's timer store
        self._save(ctx, before - {w for w in before if w < limit})

    def close(self) -> None:
        pass


class SettingsMap(StatefulProcessor):
    """Applies each key's put/remove log to a map state and emits the key's
    current settings after every micro-batch; the latest emission per key is
    its map so far.  Names compare exactly; other ops are ignored."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.settings = handle.getMapState("settings", "name string", "value double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last_seq = None
        for seq, op, name, value in sorted(((r["seq"], r["op"], r["name"], r["value"]) for r in rows),
                                           key=lambda r: r[0]):
            if op == "put":
                self.settings.updateValue((name,), (value,))
            elif op == "remove" and self.settings.containsKey((name,)):
                self.settings.removeKey((name,))
            last_seq = seq
        current = {k[0]: v[0] for k, v in self.settings.iterator()}
        yield Row(id=key[0], seq=last_seq, settings=current)

    def close(self) -> None:
        pass
