"""Repair of conversations whose turns do not alternate.

A repaired conversation has an optional system turn and then pairs of a user's and an assistant's turn, told by the first letter of
their roles.  Turns may be kept, get another role, be deleted, or be inserted without text; blank and repeated turns must go, and
a truncated one costs extra if it stays.  Of the cheapest edits, those whose initials sort first are made.

Costs come from dynamic programming backwards over the turns.  It leaves a graph of optimal arcs, one per edit that
is part of some cheapest repair.  Prefix doubling ranks each arc by the initials of its next 1, 2, 4... edits, and doubled
pointers then give the least path without walking it step by step.  An arc's initial fixes where it leads, so
the least audit of 2n edits begins with the least one of n.

Texts never gather: costs and paths need a few bytes of each turn, and digests are taken turn by turn from sorted rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is that of a truncated turn that stays
EDITS = "DIKR"  # initials in ASCII order
REPAIRS = pa.schema([("cost", pa.int64()), ("audit", pa.string()), ("places", pa.list_(pa.int32())), ("roles", pa.list_(pa.string()))])
REPAIRS_DDL = "conv_id long, cost long, audit string, places array<int>, roles array<string>"
BATCH_TURNS = 100_000  # whose paths a task ranks together; a longer conversation goes alone

# What came before: nothing, the system's turn, the user's or the assistant's.  A conversation may end after the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
NEXT = (USER, USER, ASSISTANT, USER)  # whose turn a changed or inserted one becomes
FITS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

Arc = tuple[int, int, int, int]  # state before, initial, turns passed, state after


@functools.cache
def step(after: tuple[int, ...], turn: str) -> tuple[int, tuple[int, ...], np.ndarray]:
    """The least costs from before a turn on, given those ``after`` it for each state, and the optimal arcs.

    ``turn`` is its role's initial and its fault: ``-`` none, ``t`` truncated, ``x`` one that must go; an empty one is the end.
    Costs are told as the least of them and what each state adds to it, which takes few values however long a conversation is.
    """
    arcs: list[tuple[int, Arc]] = []
    for state in range(4):
        if not turn:
            arcs += [(0, (state, 0, 0, state))] if state in ENDS else []
            continue
        arcs.append((DELETE + after[state], (state, 1 + EDITS.index("D"), 1, state)))
        if turn[1] != "x":
            stays = TRUNCATED if turn[1] == "t" else 0
            arcs.append((REROLE + stays + after[NEXT[state]], (state, 1 + EDITS.index("R"), 1, NEXT[state])))
            if (kept := FITS.get((turn[0], state))) is not None:
                arcs.append((KEEP + stays + after[kept], (state, 1 + EDITS.index("K"), 1, kept)))
    costs = [min([cost for cost, arc in arcs if arc[0] == state], default=10**6) for state in range(4)]
    # two inserted turns in a row are as many as a repair can need
    for _ in range(2):
        arcs += [(INSERT + costs[NEXT[state]], (state, 1 + EDITS.index("I"), 0, NEXT[state])) for state in range(4)]
        costs = [min(cost for cost, arc in arcs if arc[0] == state) for state in range(4)]
    best = sorted({arc for cost, arc in arcs if cost == costs[arc[0]]})
    return min(costs), tuple(c - min(costs) for c in costs), np.array(best)


def least_paths(starts: np.ndarray, before: np.ndarray, initial: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of all paths from each node of ``starts``, the one with the least initials: its arcs, and which start each belongs to.

    Arcs lead from node ``before`` to ``after`` and are sorted by node and initial; those with initial 0 end a path.
    """
    first = np.searchsorted(before, np.arange(before[-1] + 2))
    rank, follow, jumps = initial.astype(np.int64), first[after], []
    while True:
        jumps.append(follow)
        _, rank = np.unique(rank * (rank.max() + 1) + rank[follow], return_inverse=True)
        if not initial[follow].any():
            break
        follow = follow[follow]
    # the least of the arcs at each start, then all arcs 2^k edits on, from the widest jump to the single one
    order = np.lexsort((rank, before))
    path, owner, at = order[first[starts]], np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for k in reversed(range(len(jumps))):
        path, owner, at = np.append(path, jumps[k][path]), np.append(owner, owner), np.append(at, at + (1 << k))
        on = initial[path] > 0
        path, owner, at = path[on], owner[on], at[on]
    order = np.lexsort((at, owner))
    return path[order], owner[order]


def audits(conversations: list[list[str]]) -> list[tuple[int, str, list[int | None], list[str | None]]]:
    """The cheapest repair of each conversation, whose turns are as in ``step``.

    Gives its cost, the initials of its edits, and for each repaired turn its place before (1, 2...; null if
    inserted) and its role if that is new.
    """
    costs, starts, arcs = [], [], []
    for turns in conversations:
        cost, costs_after, own = 0, (0, 0, 0, 0), []
        for turn in ["", *reversed(turns)]:
            least, costs_after, best = step(costs_after, turn)
            cost += least
            own.append(best)
        costs.append(cost + costs_after[START])
        starts.append(len(arcs))
        arcs += reversed(own)
    position = np.arange(len(arcs)).repeat([len(a) for a in arcs])
    state, initial, passed, following = np.concatenate(arcs).T
    path, owner = least_paths(4 * np.array(starts), 4 * position + state, initial, 4 * (position + passed) + following)
    letters = np.frombuffer(f" {EDITS}".encode(), np.uint8)[initial[path]].tobytes().decode()
    place, role = position[path] - np.array(starts)[owner] + 1, np.where(following[path] == USER, "user", "assistant")
    ends, found = np.searchsorted(owner, np.arange(len(starts) + 1)), []
    for cost, a, b in zip(costs, ends, ends[1:]):
        turns = [(None if edit == "I" else p, None if edit == "K" else r)
                 for edit, p, r in zip(letters[a:b], place[a:b].tolist(), role[a:b].tolist()) if edit != "D"]
        found.append((cost, letters[a:b], [p for p, _ in turns], [r for _, r in turns]))
    return found


def _numbered(messages: DataFrame) -> DataFrame:
    """``messages`` with the place of each turn in its conversation, its fault, and its code as in ``step``."""
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                           F.coalesce("text", F.lit(" ")).alias("text"))
    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial, end = F.left("role", F.lit(1)), F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    code = F.concat(F.rpad(initial, 1, " "), F.when(F.col("fault").isNull(), "-").when(F.col("fault") == "truncated", "t").otherwise("x"))
    return (rows.withColumn("place", F.row_number().over(turns))
            .withColumn("illegal", (F.col("place") > 1) & ~F.concat(F.lag(initial).over(turns), initial).isin("su", "ua", "au"))
            .withColumn("new_turn", F.col("turn").isNotNull() & ~F.lag("turn").over(turns).eqNullSafe(F.col("turn")))
            .withColumn("fault", fault).withColumn("code", code))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest repairs of conversations given as (conv_id, codes of their turns)."""
    ids, turns, size = [], [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *[pa.array(c, f.type) for c, f in zip(zip(*audits(turns)), REPAIRS)]],
                                          ["conv_id", *REPAIRS.names])

    for rows in batches:
        for conv_id, own in zip(*[c.to_pylist() for c in rows.columns]):
            if ids and size + len(own) > BATCH_TURNS:
                yield batch()
                ids, turns, size = [], [], 0
            ids.append(conv_id)
            turns.append(own)
            size += len(own)
    if ids:
        yield batch()


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and the cheapest repair of each conversation, and its repaired turns.

    ``messages`` has conv_id, turn, role and text; other columns are left out.  Rows go by turn, null first, those of one turn by role
    and text.  Null roles and texts count as one space; rows without a ``conv_id`` are one conversation.  An
    empty table gives no rows.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) and (conv_id, nth, role, text).
    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the turns that may not follow
    the one before them, and ``audit`` holds the initials of the edits.
    """
    spark, path = messages.sparkSession, new_run_dir(messages.sparkSession, "conversations")
    _numbered(messages).write.parquet(f"{path}/turns")
    turns = spark.read.parquet(f"{path}/turns")

    missing = F.max("turn").cast("decimal(38,0)") - F.min("turn") + 1 - F.count_if("new_turn")
    codes = F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda t: t["code"])
    found = turns.groupBy("conv_id").agg(
        F.coalesce(missing.try_cast("long"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), codes.alias("codes"))
    found.write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    found.select("conv_id", "codes").mapInArrow(_repairs, REPAIRS_DDL).write.parquet(f"{path}/repairs")
    repairs = spark.read.parquet(f"{path}/repairs")

    new = repairs.select(F.col("conv_id").alias("_id"), F.posexplode(F.arrays_zip("places", "roles")).alias("nth", "t"))
    joined = new.join(turns, F.col("_id").eqNullSafe(F.col("conv_id")) & (F.col("t.places") == F.col("place")), "left")
    repaired = joined.select(F.col("_id").alias("conv_id"), "nth", F.coalesce("t.roles", "role").alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"))
    summary = found.drop("codes").join(repairs.select(F.col("conv_id").alias("_id"), "cost", "audit"),
                                       F.col("_id").eqNullSafe(F.col("conv_id"))).drop("_id")
    return summary, repaired


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns (conv_id, nth, role, text) as lines ``role:text``: (conv_id, repaired_sha256)."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for conv_id, own in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(own)[1].encode())
            for _, line in own:
                digest.update(f"\n{line}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    lines = turns.select("conv_id", "nth", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "nth").select("conv_id", "line")
            .mapInArrow(digested, "conv_id long, repaired_sha256 string"))
