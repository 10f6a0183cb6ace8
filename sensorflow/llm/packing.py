"""Packing of token sequences by minimum bin slack.

Each sequence takes the longest piece that is left, and of all other lengths
the combination that fills the rest best, found by subset sums on a bit set.
Lengths are bounded, so the plan only needs how many pieces of each length
there are: a combination serves as many sequences as its lengths allow, and
each one uses up a length.  The plan stays as small as the longest sequence,
however many pieces there are, and tells every piece its place from its rank
among pieces of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .columns import read, sized
from .word_ids import default_tokenizer, encoder

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("part", pa.int64()), ("nth", pa.int64())])


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The combination of available lengths with the largest sum up to ``room``; long lengths are preferred."""
    reached, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if 0 < n <= room), reverse=True):
        left, power = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            times = min(power, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & limit
            left, power = left - times, 2 * power
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def plan(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, times per sequence, first sequence, number of sequences, offset)."""
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(rest, room - longest)
        chosen[longest] += 1
        repeats, offset = min(left[n] // times for n, times in chosen.items()), 0
        for length, times in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], times, sequence, repeats, offset))
            offset += length * times
            used[length] += times * repeats
            left[length] -= times * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int) -> DataFrame:
    """The ids of ``docs`` (doc_id, text), each with ``end_id`` behind it, in pieces of at most ``room``.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, seen = encoder(tokenizer).encode, end_id.to_bytes(4, "little"), Counter()
        part, width = TaskContext.get().partitionId(), 4 * room
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()) + end
                for i, at in enumerate(range(0, len(ids), width)):
                    own = ids[at:at + width]
                    rows.append((doc_id, i, at // 4, len(own) // 4, own, part, seen[len(own)]))
                    seen[len(own)] += 1
            columns = zip(*rows) if rows else [[]] * len(PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary, part long, nth long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, room: int = 2048) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``room`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.
    Only documents longer than ``room`` are cut.  Null and empty texts are the end id alone.  Rows that
    share a ``doc_id`` are documents of their own.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer, end_id, room).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    # how many pieces of a length the tasks before had: at most one row per task and length
    counted = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select(F.col("length").alias("_length"), F.col("part").alias("_part"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = np.array(sorted(plan(totals, room)), np.int64).reshape(-1, 6)
    keys = (rows[:, 0] << 48) + rows[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, at = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        found = rows[np.searchsorted(keys, (size << 48) + at, side="right") - 1]
        within, times = at - found[:, 1], found[:, 2]
        return pd.DataFrame({"sequence_id": found[:, 3] + within // times, "offset": found[:, 5] + within % times * size})

    ranked = pieces.join(sized(before), (F.col("length") == F.col("_length")) & (F.col("part") == F.col("_part")))
    placed = ranked.withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a digest of each piece's ids."""
    packed = pack(read(spark, base, "documents").select("doc_id", "text"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
