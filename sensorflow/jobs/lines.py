"""Jobs over raw lines and text: lengths, fields, prefixes, ids and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregates, transforms
from ..sources.tables import load
from .common import lines, reading_table, split_words_sql, utf16_length_sql, with_readings


def line_lengths(spark: SparkSession, base: str) -> DataFrame:
    """seq and UTF-16 length of every raw line, bad lines included."""
    return transforms.line_lengths(lines(spark, base))


LINE_LENGTHS_SQL = f"SELECT seq, {utf16_length_sql('line')} AS length FROM reading_lines"


def split_fields(spark: SparkSession, base: str) -> DataFrame:
    """One row per comma-separated field of every raw line: seq, pos, field."""
    return transforms.split_fields(lines(spark, base))


SPLIT_FIELDS_SQL = f"""
SELECT seq, CAST(pos AS INTEGER) AS pos, f[pos] AS field FROM (
  SELECT seq, f, unnest(generate_series(1, len(f))) AS pos
  FROM (SELECT seq, {split_words_sql('line', ',')} AS f FROM reading_lines) AS s
) AS e
"""


def filter_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines starting with 'sensor_1' (sensor_10 and the like included)."""
    return transforms.filter_prefix(lines(spark, base), "sensor_1")


FILTER_PREFIX_SQL = "SELECT seq, arrived_at, line FROM reading_lines WHERE starts_with(line, 'sensor_1')"


def id_length(spark: SparkSession, base: str) -> DataFrame:
    """seq, id and the id's UTF-16 length of every reading."""
    return transforms.id_length(reading_table(spark, base))


ID_LENGTH_SQL = with_readings(f"SELECT seq, id, {utf16_length_sql('id')} AS id_length FROM readings")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """(word, n): occurrences of every space-separated word over all text lines."""
    return aggregates.word_count(load(spark, base, "text_lines"))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({split_words_sql('line')}) AS word FROM text_lines
) AS w GROUP BY word
"""


def word_index(spark: SparkSession, base: str) -> DataFrame:
    """A search index over the text files: word, file, n and the lines that hold it."""
    return aggregates.word_index(load(spark, base, "text_lines"))


WORD_INDEX_SQL = r"""
SELECT word, file, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT file, line_no, unnest(regexp_extract_all(lower(line), '[\p{L}\p{M}\p{N}]+')) AS word FROM text_lines) AS w
GROUP BY word, file"""


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    """(word, n): one row per word occurrence with the word's running count,
    as the text stream emits it once every line has been read."""
    from ..streaming.jobs import run_word_count_stream
    return run_word_count_stream(spark, base)


STREAM_WORD_COUNT_SQL = f"""
SELECT word, unnest(generate_series(1, n)) AS n FROM ({WORD_COUNT_SQL}) AS c
"""
