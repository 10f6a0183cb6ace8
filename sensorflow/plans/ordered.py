"""Ordered scans per key that never put a hot key's rows into one task.

Many sensor operators are folds over a key's rows in arrival order: running
counts, running maxima, the previous value, the last ten values, segments.  The obvious
plan, a window partitioned by the key, sends every row of a key to one task.
That is right for all keys but the hot ones: a sensor that holds a third of
the data would be a single task of a third of the data.

``chunks`` finds the hot keys with a frequent-items sketch and cuts the order column into ranges ("chunks") that hold
less than a task's share of the whole table.  A scan then takes

1. one shuffle by (key, chunk), where all rows of an ordinary key share one chunk; inside it a window ordered by the
   order column computes the local running values;
2. for the hot keys alone, one summary row per (key, chunk) with its totals and last values, and a window
   over these rows that tells what each chunk carries in from those before it;
3. a join of the carries on (key, chunk), along which the rows are already partitioned.

There are fewer hot keys than twice the tasks, whatever the number of keys, so the summary stays small.
What is carried is associative (counts, sums, extremes, also of structs, and segments), so the values
are those of the sequential fold.  The plan is the same at every size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
CHUNKS_PER_TASK = 2  # of the shuffle; a key with more rows than such a chunk is hot
MOST_SKETCHED = 100_000  # keys that the sketch can name
FARTHEST = 10**15  # chunk numbers end here on either side


@dataclass(frozen=True)
class Prefix:
    """A running aggregate: ``kind`` is count, sum, max or min; ``value`` is
    the aggregated column (ignored for count); ``inclusive`` includes the
    current row."""

    kind: str
    value: Column | str | None = None
    inclusive: bool = True


@dataclass(frozen=True)
class History:
    """The previous ``k`` values of ``value`` within the key, oldest first."""

    value: Column | str
    k: int


@dataclass(frozen=True)
class Chunks:
    """``number`` grows with the order.  Rows are cut by it for the values ``hot`` of column ``key``, or for all keys if
    ``key`` is None or not the first key of a scan."""

    number: Column
    key: str | None = None
    hot: tuple = ()

    def hot_rows(self, keys: list[str]) -> Column:
        """Whether a row's key is cut into chunks."""
        return F.col(self.key).isin(*self.hot) if self.key and keys[:1] == [self.key] else F.lit(True)


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def chunks(df: DataFrame, order, key: str | None = None, rows_per_chunk: int | None = None) -> Chunks:
    """Chunks of ``df`` along ``order``, an integral column, and the hot values of its column ``key``.

    It runs one small aggregate over these columns.  A chunk has
    about ``rows_per_chunk`` rows of the whole table, by default half of a shuffle task's share.  Chunks are
    ranges of equal width; rows with equal order values always share one.  The width follows from where the middle 98%
    of the rows lie, so a few odd values add chunks of their own and widen no other.
    """
    value, parts = _c(order).cast("long"), CHUNKS_PER_TASK * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    aggregates = [F.percentile_approx(value, [0.01, 0.99]).alias("middle"), F.count(value).alias("n")]
    if key:
        named = min(2 * parts, MOST_SKETCHED)
        aggregates.append(F.expr(f"approx_top_k(`{key}`, {named}, {8 * named})").alias("top"))
    stats = df.agg(*aggregates).first()
    rows = rows_per_chunk or max(1, stats["n"] // parts)
    low, high = stats["middle"] or (0, 0)
    width = max(1, 100 * (high - low) // (98 * max(1, -(-stats["n"] // rows))))
    # decimal arithmetic: the width and the offset may exceed 64 bits
    offset = F.floor((value.cast("decimal(21,0)") - F.lit(low).cast("decimal(21,0)")) / F.lit(str(width)).cast("decimal(21,0)"))
    number = F.greatest(F.least(offset, F.lit(FARTHEST)), F.lit(-FARTHEST)).cast("long")
    return Chunks(number, key, tuple(t["item"] for t in stats["top"] if t["count"] > rows and t["item"] is not None) if key else ())


_AGG = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("count", "sum"):
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def _last_k(arr: Column, k: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k) + F.lit(1), F.lit(1)), k)


def _cut(df: DataFrame, keys: list[str], cut: Chunks) -> DataFrame:
    """``df`` with its chunk, the same one for all rows of an ordinary key."""
    return df.withColumn(CHUNK, F.when(cut.hot_rows(keys), cut.number).otherwise(F.lit(0)))


def _carried(rows: DataFrame, carry: DataFrame, part: list[str]) -> DataFrame:
    """``rows`` with what their chunk carries in, null where nothing came before."""
    renamed = carry.withColumnsRenamed({c: f"_k_{c}" for c in part})
    # plain equality keeps the join on the (key, chunk) partitioning of the rows
    return rows.join(renamed, [rows[c] == renamed[f"_k_{c}"] for c in part], "left")


def ordered_scan(df: DataFrame, keys: list[str], order, prefix: dict[str, Prefix] | None = None,
                 history: dict[str, History] | None = None, rows_per_chunk: int | None = None,
                 chunking: Chunks | None = None, chunk_on=None, keep_chunk: bool = False) -> DataFrame:
    """Add running aggregates and previous-value lists per key in ``order``.

    ``keys`` may be empty for a scan over the whole table; key values must not
    be null.  ``order`` is a column name or a list of names, unique within a
    key.  Chunks follow ``chunk_on`` (default: the first order column), which
    must be integral and must not decrease along ``order``; pass ``chunking``
    from ``chunks`` to size them once for several scans.
    ``prefix`` maps new column names to ``Prefix`` specs, ``history`` maps new
    column names to ``History`` specs.  Counts come back as long, an empty
    history as an empty array.  With ``keep_chunk`` the rows keep their column ``_chunk``, by which and the keys they are
    partitioned.
    """
    prefix, history = prefix or {}, history or {}
    order = [order] if isinstance(order, str) else list(order)
    cut = chunking or chunks(df, chunk_on if chunk_on is not None else order[0], (keys or [None])[0], rows_per_chunk)
    part = [*keys, CHUNK]
    base = d = _cut(df, keys, cut)
    # with no lookback beyond one row, chunk totals and tails are plain aggregates, without a sort
    aggregate_summary = all(spec.k == 1 for spec in history.values())

    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    tmp = {}
    for name, spec in prefix.items():
        value = F.lit(1) if spec.kind == "count" else _c(spec.value)
        agg = _AGG[spec.kind]
        tmp[name] = (f"_inc_{name}", f"_exc_{name}")
        d = d.withColumn(tmp[name][0], agg(value).over(upto))
        if not spec.inclusive:
            d = d.withColumn(tmp[name][1], agg(value).over(before))
    for name, spec in history.items():
        d = d.withColumn(f"_hist_{name}", F.collect_list(_c(spec.value)).over(w.rowsBetween(-spec.k, -1)))

    # per-chunk summary of the hot keys: totals and tails (the chunk's last values)
    if aggregate_summary:
        last_by = F.struct(*[F.col(o) for o in order])
        aggs = [(F.count(F.lit(1)) if spec.kind == "count" else _AGG[spec.kind](_c(spec.value))).alias(f"_tot_{n}")
                for n, spec in prefix.items()]
        aggs += [F.array(F.max_by(_c(spec.value), last_by)).alias(f"_tail_{n}") for n, spec in history.items()]
        summary = base.filter(cut.hot_rows(keys)).groupBy(*part).agg(*aggs)
    else:
        tails = [F.collect_list(_c(spec.value)).over(w.rowsBetween(-(spec.k - 1), 0)).alias(f"_tail_{n}") for n, spec in history.items()]
        totals = [F.col(tmp[n][0]).alias(f"_tot_{n}") for n in prefix]
        summary = d.filter(cut.hot_rows(keys)).select(*part, *totals, *tails, F.lead(F.lit(1)).over(w).isNull().alias("_is_last"))
        summary = summary.filter("_is_last")

    ws = Window.partitionBy(*keys).orderBy(CHUNK) if keys else Window.orderBy(CHUNK)
    carry_cols = [F.col(c) for c in part]
    for name, spec in prefix.items():
        agg = F.sum if spec.kind == "count" else _AGG[spec.kind]
        carry_cols.append(agg(F.col(f"_tot_{name}")).over(ws.rowsBetween(Window.unboundedPreceding, -1))
                          .alias(f"_carry_{name}"))
    for name, spec in history.items():
        prev_tails = F.flatten(F.collect_list(F.col(f"_tail_{name}")).over(ws.rowsBetween(-spec.k, -1)))
        carry_cols.append(_last_k(prev_tails, spec.k).alias(f"_carry_{name}"))
    out = _carried(d, summary.select(*carry_cols), part)
    for name, spec in prefix.items():
        local = F.col(tmp[name][0] if spec.inclusive else tmp[name][1])
        col = _combine(spec.kind, F.col(f"_carry_{name}"), local)
        if spec.kind == "count":
            col = F.coalesce(col, F.lit(0)).cast("long")
        out = out.withColumn(name, col)
    for name, spec in history.items():
        carry_in, local = F.col(f"_carry_{name}"), F.col(f"_hist_{name}")
        both = F.when(carry_in.isNull(), local).otherwise(F.concat(carry_in, local))
        out = out.withColumn(name, _last_k(both, spec.k))
    return _drop_scratch(out, [*df.columns, *prefix, *history, *([CHUNK] if keep_chunk else [])])


def segment_scan(df: DataFrame, key: str, order: str, value: str, apart: Callable[[Column, Column], Column], chunking: Chunks,
                 best: str | None = None) -> DataFrame:
    """Number the segments of each key in ``order`` in one scan, as ``segment`` (1, 2...).

    A row starts a segment if it is its key's first or ``apart(value of the row before, its own value)`` holds.  With ``best``, also
    add ``segment_best``, that column's maximum over the segment so far (NaN ranks above every number).  Neither ``value`` nor
    ``apart`` may be null.

    A chunk carries the last value, the segment it ends in and that segment's maximum.
    """
    part, hot = [key, CHUNK], chunking.hot_rows([key])
    w = Window.partitionBy(*part).orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best_value = _c(best) if best else F.lit(None).cast("int")
    d = _cut(df, [key], chunking).withColumn("_before", F.lag(value).over(w))
    d = d.withColumn("_starts", F.when(F.col("_before").isNull(), F.lit(0)).otherwise(apart(F.col("_before"), F.col(value)).cast("int")))
    d = d.withColumn("_local", F.sum("_starts").over(run))
    # segment numbers grow, so the greatest pair is the current segment and its maximum
    d = d.withColumn("_top", F.max(F.struct(F.col("_local").alias("s"), best_value.alias("b"))).over(run))

    ends = d.filter(hot).groupBy(*part).agg(
        F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_last"), F.max("_top").alias("_tail"),
        F.max(F.when(F.col("_local") == 0, best_value)).alias("_head"))
    ws = Window.partitionBy(key).orderBy(CHUNK)
    last = F.lag("_last").over(ws)
    starts = ends.withColumn("_opens", F.when(last.isNull(), F.lit(1)).otherwise(apart(last, F.col("_first")).cast("int")))
    done = F.coalesce(F.sum("_tail.s").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = starts.withColumn("_base", F.sum("_opens").over(ws) + done)
    greatest = F.greatest(F.struct(F.col("_base").alias("s"), F.col("_head").alias("b")),
                          F.struct((F.col("_base") + F.col("_tail.s")).alias("s"), F.col("_tail.b").alias("b")))
    carry = starts.withColumn("_greatest", greatest).select(
        *part, "_base", F.max("_greatest").over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))

    out = _carried(d, carry, part).withColumn("segment", F.coalesce("_base", F.lit(1).cast("long")) + F.col("_local"))
    own = F.struct(F.col("segment").alias("s"), F.col("_top.b").alias("b"))
    out = out.withColumn("segment_best", F.greatest(own, F.col("_carry"))["b"]) if best else out
    return _drop_scratch(out, [*df.columns, "segment", *(["segment_best"] if best else [])])


def _drop_scratch(out: DataFrame, keep: list[str]) -> DataFrame:
    return out.drop(*[c for c in out.columns if c.startswith("_") and c not in keep])
