"""Packing of token sequences by best fit, longest pieces first.

Documents longer than a window are first cut into full windows; what is left of them, and all
other documents, go one after another, longest first, into the open window that they fill best.  A segment tree over
the room left in open windows finds it.  Windows that took the same lengths are alike, so the plan keeps them as groups:
it needs only how many pieces there are of each length, and is as small as a window however many documents there are.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .byte_ids import byte_encoder
from .columns import read, sized

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("part", pa.int64()), ("nth", pa.int64())])


class OpenWindows:
    """Groups of windows with room left, as (first window, number of windows), in a segment tree over that room."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def add(self, left: int, first: int, number: int) -> None:
        """Open ``number`` windows from ``first`` on with ``left`` tokens of room each; full ones stay closed."""
        if left and number:
            self.groups[left].append((first, number))
            self._mark(left)

    def take(self, left: int) -> tuple[int, int]:
        """Remove a group of windows with exactly ``left`` tokens of room."""
        group = self.groups[left].pop()
        self._mark(left)
        return group

    def _mark(self, left: int) -> None:
        node = self.leaves + left
        self.any[node] = bool(self.groups[left])
        while node := node // 2:
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of an open window that still holds ``length``."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def plan(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, pieces per window, first window, offset): where pieces of each length go, by rank."""
    windows, rows, made = OpenWindows(room), [], 0
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            left = windows.tightest(length)
            if left is None:
                left, first, number = room, made, -(-(end - rank) // (room // length))
                made += number
            else:
                first, number = windows.take(left)
            # a window that took a piece is now the tightest one, as long as it can hold another
            each = min(left // length, end - rank)
            filled = min(number, (end - rank) // each)
            rows.append((length, rank, each, first, room - left))
            windows.add(left - each * length, first, filled)
            windows.add(left, first + filled, number - filled)
            rank += each * filled
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int) -> DataFrame:
    """The ids of ``docs`` (doc_id, text), each with ``end_id`` behind it, in full windows and a rest.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, seen, part = byte_encoder(tokenizer).encode, np.array([end_id], "<u4"), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.concatenate([encode(text.as_py()), end])
                for start in range(0, len(ids), room):
                    own = ids[start:start + room]
                    rows.append((doc_id, start, len(own), own.tobytes(), len(ids), part, seen[len(own)]))
                    seen[len(own)] += 1
            columns = zip(*rows) if rows else [[]] * len(PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, start long, length long, ids binary, doc_tokens long, part long, nth long")


def pack_windows(docs: DataFrame, tokenizer: str, end_id: int = 1, room: int = 2048) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``room`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.  Only documents longer
    than ``room`` are cut.  Null and empty texts are the end id alone, and rows that share a ``doc_id`` are documents of
    their own.  Other columns of ``docs`` are left out; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "window-pieces")
    token_pieces(docs, tokenizer, end_id, room).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    # a piece's rank among those of its length: its number within its task after all those of earlier tasks
    counted = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select(F.col("length").alias("_length"), F.col("part").alias("_part"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = np.array(sorted(plan(totals, room)), np.int64).reshape(-1, 5)
    keys = (rows[:, 0] << 48) + rows[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, at = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first_rank, each, window, offset = rows[np.searchsorted(keys, (size << 48) + at, side="right") - 1].T
        within = at - first_rank
        return pd.DataFrame({"sequence_id": window + within // each, "offset": offset + within % each * size})

    ranked = pieces.join(sized(before), (F.col("length") == F.col("_length")) & (F.col("part") == F.col("_part")))
    placed = ranked.withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "start", "length", "ids", "doc_tokens", "place.sequence_id", "place.offset")


def document_windows(spark: SparkSession, base: str) -> DataFrame:
    """All documents in windows of 2048 tokens, with a digest of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_windows(read(spark, base, "documents").select("doc_id", "text"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
