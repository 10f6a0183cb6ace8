"""Exact join of documents by the Jaccard similarity of their word shingles.

The join treats sets by size.  Small sets that reach the threshold differ by one
element at most on each side, so all their subsets with one element less are
enumerated, and equal subsets meet.  Large sets meet in inverted lists: with all
shingles in one order, rare ones first, two sets of a similarity of 0.9 share one of
their first tenth, and so on for other thresholds.  Where enumeration ends is chosen
by comparing its cost with that of the lists.

No list is expanded into all its pairs.  A first scan proposes each set with the head
of its size range in the list, and the links found join most copies into components.
A second scan proposes only pairs whose components still differ, and only where the
rarer shingles that a set has before a shared one leave room for enough others in
common.  Every proposed pair is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ..session import new_run_dir
from .columns import read
from .components import components

SHINGLE_WORDS = 3
PERCENT = 90  # the least Jaccard similarity of a link, unless the caller gives another
SKETCH_CELLS = 1 << 20
MOST_BROADCAST = 1_000_000  # ids; more are joined by a shuffle
SEEN_SETS = 200_000  # per task, to keep the shingles of exact copies only once
LIST = ["token", "position", "size", "node"]
LIST_DDL = "token long, position long, size long, node long"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles; of all words as one, if there are fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both concern ASCII characters only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = _mixed(mixed ^ hashes[i:n + i])
    return np.unique(mixed)


def _packed(values: np.ndarray) -> bytes:
    """The upper 40 bits of each hash: four bytes of all, then one byte of all."""
    return (values >> np.uint64(32)).astype("<u4").tobytes() + ((values >> np.uint64(24)) & np.uint64(255)).astype("u1").tobytes()


def _unpacked(content) -> np.ndarray:
    n = len(content) // 5
    return (np.frombuffer(content, "<u4", n).astype(np.uint64) << np.uint64(8)) | np.frombuffer(content, "u1", n, 4 * n)


def _parity(values: np.ndarray) -> bytes:
    """One bit for each of about half as many cells as there are hashes: whether a cell holds an odd number."""
    cells = 1 << max(6, (len(values) // 2).bit_length())
    return np.packbits(np.bincount((values % np.uint64(cells)).astype(np.int64), minlength=cells) & 1).tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """At least so many elements are in one of two sets only: each can turn one parity bit."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def one_change(percent: int) -> int:
    """The largest size up to which similar sets differ by one element at most on each side."""
    return -(-2 * percent // (100 - percent)) + 1


def _least_shared(total, percent: int):
    """How many elements similar sets share at least, if they have ``total`` together."""
    return -(-percent * total // (100 + percent))


def shingle_sets(docs: DataFrame, text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """Each row of ``docs`` without its text, the hash ``node`` of its shingle set (null if empty), and the set.

    Copies of a set in one task carry its shingles once.
    """
    kept = [c for c in docs.columns if c != text]
    schema = (T.StructType().add("_row", docs.select(*[F.col(f"`{c}`") for c in kept]).schema)
              .add("node", "long").add("n_shingles", "long").add("shingles", "binary")
              .add("parity", "binary"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, contents, parities = [], [], [], []
            for value in batch.column(1):
                found = shingles(value.as_py(), width)
                node = int(np.uint64(xxh3_64_intdigest(found.tobytes())).astype(np.int64)) if len(found) else None
                nodes.append(node)
                sizes.append(len(found))
                new = node is not None and node not in seen
                contents.append(_packed(found) if new else None)
                parities.append(_parity(found) if new else None)
                if len(seen) < SEEN_SETS:
                    seen.add(node)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(contents, pa.binary()), pa.array(parities, pa.binary())],
                                             ["_row", "node", "n_shingles", "shingles", "parity"])

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(f"`{text}`").alias("text")) \
        .mapInArrow(sets, schema)


def frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall in each of ``SKETCH_CELLS`` cells, an upper bound for each shingle."""
    chunk = 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_CELLS, np.int64)
        for batch in batches:
            found = [_cells(_unpacked(value.as_buffer())) for value in batch.column(0)]
            total += np.bincount(np.concatenate(found), minlength=SKETCH_CELLS) if found else 0
        parts = [p.astype("<u8").tobytes() for p in total.reshape(-1, chunk)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["chunk", "counts"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, "<u8") for c in frame["counts"]], axis=0, dtype=np.uint64)
        return pd.DataFrame({"chunk": frame["chunk"][:1], "counts": [total.tobytes()]})

    parts = sets.select("shingles").mapInArrow(count, "chunk long, counts binary").groupBy("chunk") \
        .applyInPandas(add, "chunk long, counts binary").collect()
    return np.concatenate([np.frombuffer(r["counts"], "<i8") for r in sorted(parts)])


def _cells(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(SKETCH_CELLS)).astype(np.int64)


def _rarest(values: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles that any similar set shares one of: the rarest, with ties by value."""
    length = len(values) - -(-percent * len(values) // 100) + 1
    return np.lexsort((values, counts[_cells(values)]))[:length]


def choose_boundary(sets: DataFrame, counts: np.ndarray, percent: int = PERCENT) -> int:
    """The largest set size whose subsets are enumerated.

    A subset costs one row.  A shingle in a list costs a row and a look at the sets that share it, for which
    stands what its cell holds beyond a usual one.
    """
    usual = int(np.median(counts))

    @F.pandas_udf("double")
    def list_cost(column: pd.Series) -> pd.Series:
        found = [_unpacked(v) for v in column]
        return pd.Series([float(np.maximum(1, counts[_cells(v)][_rarest(v, counts, percent)] - usual).sum()) for v in found])

    small = sets.filter(F.col("n_shingles") <= one_change(percent))
    cost = {r[0]: (r[1], r[2]) for r in small.groupBy("n_shingles").agg(F.count(F.lit(1)), F.sum(list_cost("shingles"))).collect()}

    def total(boundary: int) -> float:
        # sets near the boundary need both, to meet those beyond it
        return sum(n * (size + 1) * (size <= boundary) + lists * (100 * size >= percent * (boundary + 1))
                   for size, (n, lists) in cost.items())

    return min(range(one_change(percent) + 1), key=total)


def postings(sets: DataFrame, counts: np.ndarray, boundary: int, percent: int = PERCENT) -> DataFrame:
    """Rows (token, position, size, node): every subset or list in which a set can meet a similar one.

    ``position`` tells how many rarer shingles the set has.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, positions = [], []
            for value in batch.column(2):
                found, own = _unpacked(value.as_buffer()), []
                if 100 * len(found) >= percent * (boundary + 1):
                    own.append(_mixed(found[_rarest(found, counts, percent)]))
                    positions.append(np.arange(len(own[0])))
                if len(found) <= boundary:
                    parts = _mixed(found + np.uint64(1))
                    own.append(_mixed(parts.sum() - np.append(parts, np.uint64(0))))
                    positions.append(np.zeros(len(parts) + 1, np.int64))
                tokens.append(np.concatenate(own))
            lengths = [len(t) for t in tokens]
            rows = np.repeat(np.arange(batch.num_rows), lengths)
            if len(rows):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(positions)),
                    batch.column(1).take(pa.array(rows)), batch.column(0).take(pa.array(rows))], LIST)

    return sets.select("node", "n_shingles", "shingles").mapInArrow(post, LIST_DDL)


def _can_link(size: int, position: int, other: int, other_position: int, percent: int) -> bool:
    """Whether two sets can be similar if the shingle at these positions is the first they share."""
    shared = _least_shared(size + other, percent)
    return size - position >= shared and other - other_position >= shared


def _lists(rows: DataFrame) -> DataFrame:
    return rows.repartition("token").sortWithinPartitions(*LIST)


def shared_lists(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The postings whose token has another one, each with a ``head`` it may be similar to, or null.

    A list is read as a stream.  Its first set is a head, and so is any whose size is far from all heads; they are
    the sets with the fewest shingles of their own, in a group of copies those closest to all others.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((len(LIST), 0), np.int64)  # the last row, until its successor is known
        before = token = None
        heads: list[tuple[int, int, int]] = []

        def result(part: np.ndarray, last: bool) -> pa.RecordBatch:
            nonlocal before, token, heads
            tokens = part[0]
            same = tokens[1:] == tokens[:-1]
            keep = (np.append(same, False) | np.insert(same, 0, before is not None and tokens[0] == before))[:None if last else -1]
            if len(keep):
                before = int(tokens[len(keep) - 1])
            kept, found = part[:, :len(keep)][:, keep], []
            for t, position, size, node in zip(*kept.tolist()):
                if t != token:
                    token, heads = t, []
                near = [h for h in heads if 100 * min(size, h[0]) >= percent * max(size, h[0])]
                if not near:
                    heads.append((size, position, node))
                found.append(next((h[2] for h in near if h[2] != node and _can_link(size, position, h[0], h[1], percent)), None))
            return pa.RecordBatch.from_arrays([*map(pa.array, kept), pa.array(found, pa.int64())], [*LIST, "head"])

        for batch in batches:
            part = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if part.shape[1]:
                held = part[:, -1:]
                yield result(part, last=False)
        if held.shape[1]:
            yield result(held, last=True)

    return _lists(rows).mapInArrow(scan, f"{LIST_DDL}, head long")


def pairs_across(rows: DataFrame, labels: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs in a list that can be similar and whose components differ.

    Lists of one component, such as those of large groups of copies, are left out before any list is read.
    """
    named = rows.join(labels.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        *LIST, F.coalesce("component", "node").alias("component"))
    mixed = named.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low != high").select(F.col("token").alias("_token"))
    named = named.join(mixed, F.col("token") == F.col("_token"), "left_semi")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[int, int]]:
            token, places = None, {}
            for batch in batches:
                for t, position, size, node, component in zip(*[c.to_pylist() for c in batch.columns]):
                    if t != token:
                        token, places = t, {}
                    for (other, other_position), members in places.items():
                        if _can_link(size, position, other, other_position, percent):
                            for own, nodes in members.items():
                                if own != component:
                                    yield from ((m, node) for m in nodes)
                    places.setdefault((size, position), {}).setdefault(component, []).append(node)

        rows = found()
        while part := list(islice(rows, 100_000)):
            a, b = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return _lists(named).mapInArrow(scan, "a long, b long").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar.

    Parity bits, a hundredth of the sets in size, first rule out nearly all pairs that are not.
    """
    spark = pairs.sparkSession
    path = new_run_dir(spark, "pairs")

    @F.pandas_udf("boolean")
    def possible(n: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        least = pd.Series([_least_difference(x, y) for x, y in zip(a, b)], dtype="int64")
        return least <= n - 2 * _least_shared(n, percent)

    small = sets.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("parity").alias("parity"))
    joined = (pairs.join(small.toDF("_a", "n_a", "parity_a"), F.col("a") == F.col("_a"))
              .join(small.toDF("_b", "n_b", "parity_b"), F.col("b") == F.col("_b")))
    joined.filter(possible(F.col("n_a") + F.col("n_b"), "parity_a", "parity_b")).select("a", "b").write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("needed")).distinct()
    if 2 * pairs.count() <= MOST_BROADCAST:
        needed = F.broadcast(needed)
    (sets.join(needed, F.col("node") == F.col("needed"), "left_semi").select("node", "shingles")
     .dropDuplicates(["node"]).write.parquet(f"{path}/sets"))
    own = spark.read.parquet(f"{path}/sets")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        result = []
        for x, y in zip(a, b):
            x, y = _unpacked(x), _unpacked(y)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            result.append(int((both[1:] == both[:-1]).sum()) >= _least_shared(len(both), percent))
        return pd.Series(result, dtype=bool)

    left, right = own.toDF("_a", "set_a"), own.toDF("_b", "set_b")
    joined = pairs.join(right, F.col("b") == F.col("_b")).join(left, F.col("a") == F.col("_a"))
    return joined.filter(similar("set_a", "set_b")).select("a", "b")


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """Each row of ``docs`` without its text, with ``n_shingles``, ``component_id`` and ``component`` (columns of these names are replaced).

    Rows link whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` (1 to 99) or more.
    ``component_id`` is the smallest ``doc_id`` among all rows that links lead to; ``component`` is the same
    number for exactly these rows, also where different rows share an id, and null without words.  Words are compared with
    A-Z in lower case.  Null, empty and blank texts have no shingles and link with nothing, not even each other.
    Rows without a ``doc_id`` link like others; a component of such rows alone has a null id.
    """
    if not 0 < percent < 100:
        raise ValueError(f"The similarity must be between 1 and 99 percent, not {percent}.")
    spark = docs.sparkSession
    docs = docs.drop("n_shingles", "component_id", "component")
    path = new_run_dir(spark, "shingle-sets")
    shingle_sets(docs, text, width).write.parquet(path)
    rows = spark.read.parquet(path)
    sets = rows.filter("shingles is not null")

    counts = frequencies(sets)
    boundary = choose_boundary(sets, counts, percent)
    shared_lists(postings(sets, counts, boundary, percent), percent).write.parquet(f"{path}-lists")
    posted = spark.read.parquet(f"{path}-lists")
    heads = posted.filter("head is not null").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    near = confirmed(heads, sets, percent)
    first = components(near)
    across = confirmed(pairs_across(posted, first, percent), sets, percent)
    found = components(across.unionByName(first.toDF("a", "b")))

    named = rows.select("_row", "node", "n_shingles").join(found.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left") \
        .select("_row", "n_shingles", F.coalesce("component", "node").alias("_component"))
    smallest = named.filter("_component is not null").groupBy(F.col("_component").alias("_c")) \
        .agg(F.min(F.col("_row")[doc_id]).alias("_smallest"))
    joined = named.join(smallest, F.col("_component") == F.col("_c"), "left")
    own = F.when(F.col("_component").isNull(), F.col("_row")[doc_id]).otherwise(F.col("_smallest"))
    return joined.select("_row.*", "n_shingles", own.alias("component_id"), F.col("_component").alias("component"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Shingle count and component of every document."""
    linked = link_documents(read(spark, base, "documents").select("doc_id", "text"))
    return linked.select("doc_id", "n_shingles", "component_id")
