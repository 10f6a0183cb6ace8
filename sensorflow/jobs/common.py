"""Shared inputs of the jobs and the SQL building blocks of their reference queries.

Each job module holds, per query, a function ``name(spark, base)`` that reads
the input tables under folder ``base`` and returns the result, and, where the
result can be stated in SQL, a constant ``NAME_SQL``: an independent DuckDB
query over the same tables (registered as views under their table names)
that tests compare the job with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.ordered import Chunks, chunks
from ..sources.readings import readings, topic_readings
from ..sources.tables import load


def lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw reading lines (seq, arrived_at, line)."""
    return load(spark, base, "reading_lines")


def reading_table(spark: SparkSession, base: str) -> DataFrame:
    """Readings R: parsed lines (seq, arrived_at, id, ts, temperature)."""
    return readings(lines(spark, base))


def seq_chunking(spark: SparkSession, base: str, order: str = "seq") -> Chunks:
    """Chunks of arrival order, of ``ts`` or of ``at`` (the time of arrival in microseconds), and the hot sensors.

    Sizes need no exact values, so fields are cut from the raw lines without the checks of a reading.
    """
    ts = F.substring_index(F.substring_index("line", ",", 2), ",", -1).try_cast("long")
    raw = lines(spark, base).select("seq", F.substring_index("line", ",", 1).alias("id"), ts.alias("ts"), F.unix_micros("arrived_at").alias("at"))
    return chunks(raw, order, "id")


def topic_table(spark: SparkSession, base: str, topic: str = "sensor") -> DataFrame:
    """Parsed messages of ``topic`` (partition, offset, kafka_ts, id, ts, temperature)."""
    return topic_readings(load(spark, base, "sensor_messages"), topic)


# --------------------------------------------------------------------------
# DuckDB building blocks of the reference queries

# The reading line rule in DuckDB: split at commas after dropping trailing
# ones, at least three fields, an integral ts, a temperature that is a
# decimal number, NaN or Infinity once characters up to U+0020 are trimmed.
_PARSE_SQL = """
SELECT {keep}, f[1] AS id, CAST(f[2] AS BIGINT) AS ts, CAST(t3 AS DOUBLE) AS temperature
FROM (
  SELECT {keep}, f, regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t3
  FROM (SELECT {keep}, string_split(regexp_replace({text}, ',+$', ''), ',') AS f FROM {source}) AS s
) AS p
WHERE len(f) >= 3
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(t3, '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
"""

READINGS_SQL = _PARSE_SQL.format(keep="seq, arrived_at", text="line", source="reading_lines")

TOPIC_READINGS_SQL = """
SELECT "partition", "offset", kafka_ts, id, ts, temperature FROM (
""" + _PARSE_SQL.format(
    keep='"partition", "offset", kafka_ts',
    text="txt",
    source="(SELECT \"partition\", \"offset\", \"timestamp\" AS kafka_ts, decode(value) AS txt "
           "FROM sensor_messages WHERE topic = 'sensor')",
) + ") AS m"


def _with_cte(name: str, body: str, sql: str) -> str:
    head = sql.lstrip()
    if head.upper().startswith("WITH "):
        return f"WITH {name} AS ({body}),\n{head[5:]}"
    return f"WITH {name} AS ({body})\n{sql}"


def with_readings(sql: str) -> str:
    """Prefix ``sql`` with the readings R as the CTE ``readings``."""
    return _with_cte("readings", READINGS_SQL, sql)


def with_topic_readings(sql: str) -> str:
    """Prefix ``sql`` with the parsed topic messages as the CTE ``messages``."""
    return _with_cte("messages", TOPIC_READINGS_SQL, sql)


def java_double_sql(x: str) -> str:
    """DuckDB expression: the JVM's text of double ``x`` with shortest digits
    (plain from 1e-3 to below 1e7, else d.dddE<n>; NaN; Infinity)."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"regexp_extract({s}, '^[0-9.]+')"
    exp10 = f"coalesce(TRY_CAST(regexp_extract({s}, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0)"
    int_part = f"split_part({mant}, '.', 1)"
    frac_part = f"coalesce(split_part({mant}, '.', 2), '')"
    lead_zeros = f"(length({frac_part}) - length(ltrim({frac_part}, '0')))"
    sig_exp = (f"(CASE WHEN {int_part} <> '0' THEN length({int_part}) - 1 + {exp10} "
               f"ELSE -({lead_zeros} + 1) + {exp10} END)")
    digits = f"rtrim(ltrim({int_part} || {frac_part}, '0'), '0')"
    rest = f"substr({digits}, 2)"
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || substr({digits}, 1, 1) || '.' || "
           f"(CASE WHEN {rest} = '' THEN '0' ELSE {rest} END) || 'E' || CAST({sig_exp} AS VARCHAR)")
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
            f"WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
            f"WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN CAST({x} AS VARCHAR) "
            f"ELSE {sci} END)")


def split_words_sql(text: str, delimiter: str = " ") -> str:
    """DuckDB expression: ``text`` split at ``delimiter``, trailing empty pieces dropped."""
    d = delimiter
    return (f"(CASE WHEN {text} = '' THEN [''] WHEN regexp_full_match({text}, '[{d}]+') THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({text}, '[{d}]+$', ''), '{d}') END)")


def utf16_length_sql(text: str) -> str:
    """DuckDB expression: length of ``text`` in UTF-16 code units."""
    return (f"CAST(length({text}) + length(regexp_replace({text}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) "
            f"AS INTEGER)")
