"""Tables from ordered collections.

``from_collection`` turns a list given in code into a table that keeps the
list order as ``seq`` (1-based).  ``number_in_order`` does the same for a
distributed table that already carries an order column, without bringing
the rows to the driver: the positions come from a chunked running count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.ordered import Prefix, ordered_scan
from ..schema import SENSOR_READING


def from_collection(spark: SparkSession, items: Sequence, schema: T.StructType | None = None) -> DataFrame:
    """A table of ``items`` with ``seq``, the 1-based list position, first.

    ``items`` are tuples matching ``schema`` (default: id, ts, temperature) or
    plain numbers (then the table has one ``value`` column).  A null element
    or field raises ``ValueError``; an empty list gives an empty table.
    """
    items = list(items)
    scalar = bool(items) and not isinstance(items[0], (tuple, list, dict))
    if schema is None:
        schema = T.StructType([T.StructField("value", T.LongType() if all(
            isinstance(x, int) for x in items) else T.DoubleType(), False)]) if scalar else SENSOR_READING
    rows = []
    for pos, item in enumerate(items, start=1):
        if item is None:
            raise ValueError(f"element {pos} of the collection is null")
        values = (item,) if scalar else tuple(item.values()) if isinstance(item, dict) else tuple(item)
        if any(v is None for v in values):
            raise ValueError(f"element {pos} of the collection has a null field")
        rows.append((pos, *values))
    full = T.StructType([T.StructField("seq", T.LongType(), False), *schema.fields])
    return spark.createDataFrame(rows, full)


def number_in_order(df: DataFrame, order: str = "seq", chunking=None, name: str = "seq") -> DataFrame:
    """Replace ``order`` by ``name``, the 1-based position of the row in ``order``.

    The positions come from a chunked running count over the whole table,
    so no task and not the driver ever holds all rows.  Rows with a null
    field raise an error, as a collection with a null element does.
    """
    fields = [c for c in df.columns if c != order]
    any_null = F.greatest(*[F.col(c).isNull() for c in fields], F.lit(False))
    checked = df.filter(F.assert_true(~any_null, "the collection holds a null element or field").isNull())
    numbered = ordered_scan(checked, [], order, prefix={"_pos": Prefix("count")}, chunking=chunking)
    return numbered.select(F.col("_pos").alias(name), *fields)
