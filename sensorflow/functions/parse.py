"""The reading line rule: ``id,timestamp,temperature``.

A line is split at every comma and empty fields at the end are dropped; at
least three fields must remain and later ones are ignored.

* ``id`` is field 1 exactly as written (no trimming, case kept).
* ``ts`` is field 2: an optional sign and ASCII digits only, within signed
  64 bits.  White space or a decimal point makes it bad.
* ``temperature`` is field 3 after removing leading and trailing characters
  up to U+0020: an optional sign, digits with an optional decimal point and an
  optional exponent, or ``NaN`` / ``Infinity``.

Everything is a native expression; a line that breaks the rule gives a null
struct, which routes it to the quarantine.  ``parse_lines`` splits each line
once and emits the good ones through a generator, so that later filters are
not rewritten into copies of the whole parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS_PATTERN = r"\A[+-]?[0-9]+\z"
TEMP_PATTERN = r"\A[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"
# characters up to U+0020, trimmed from both ends of the temperature field
EDGE_CHARS = "".join(chr(c) for c in range(0x21))


def _without_trailing_commas(line: Column) -> Column:
    # the regular expression only runs on the few lines that end in a comma
    return F.when(line.endswith(","), F.regexp_replace(line, ",+\\z", "")).otherwise(line)


def _trim_control(text: Column) -> Column:
    return F.trim(text, F.lit(EDGE_CHARS))


def reading_struct(line) -> Column:
    """Parse a line into ``struct(id, ts, temperature)``; null when it breaks the rule."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.split(_without_trailing_commas(line), ",", -1)
    # ``get`` gives null past the end of the array, also under ANSI mode
    id_ = F.get(fields, 0)
    ts_text = F.get(fields, 1)
    temp_text = _trim_control(F.get(fields, 2))
    ts = ts_text.try_cast("bigint")
    temperature = temp_text.try_cast("double")
    ok = (
        line.isNotNull()
        & (F.size(fields) >= 3)
        & ts_text.rlike(TS_PATTERN)
        & ts.isNotNull()
        & temp_text.rlike(TEMP_PATTERN)
        & temperature.isNotNull()
    )
    return F.when(ok, F.struct(id_.alias("id"), ts.alias("ts"), temperature.alias("temperature")))


def parse_lines(df: DataFrame, line, keep: list, bad: bool = False) -> DataFrame:
    """The ``keep`` columns plus id, ts, temperature of every row whose line
    follows the rule; other rows are left out.  With ``bad=True`` the
    opposite: the ``keep`` columns of the rows whose line breaks the rule.

    The line is split once in a projection; the checks then read the split
    fields, and a generator emits a one-element array for a kept row and an
    empty one otherwise.
    """
    line = F.col(line) if isinstance(line, str) else line
    fields = df.select(*keep, F.split(_without_trailing_commas(line), ",", -1).alias("_f"))
    typed = fields.select(
        *keep, F.size("_f").alias("_n"), F.get("_f", 0).alias("_id"), F.get("_f", 1).alias("_ts_text"),
        _trim_control(F.get("_f", 2)).alias("_t_text"))
    ts = F.col("_ts_text").try_cast("bigint")
    temperature = F.col("_t_text").try_cast("double")
    ok = ((F.col("_n") >= 3) & F.col("_ts_text").rlike(TS_PATTERN) & ts.isNotNull()
          & F.col("_t_text").rlike(TEMP_PATTERN) & temperature.isNotNull())
    if bad:
        return typed.select(*keep, F.explode(F.when(ok, F.array().cast("array<int>")).otherwise(F.array(F.lit(1))))
                            .alias("_bad")).drop("_bad")
    reading = F.struct(F.col("_id").alias("id"), ts.alias("ts"), temperature.alias("temperature"))
    empty = F.array().cast("array<struct<id:string,ts:bigint,temperature:double>>")
    return typed.select(*keep, F.inline(F.when(ok, F.array(reading)).otherwise(empty)))
