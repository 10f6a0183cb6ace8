"""Column functions for text: splitting, lengths and number formatting.

All of them are built from Spark's native expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text, delimiter: str) -> Column:
    """Split ``text`` at every single ``delimiter`` character, the way the
    classic string split of the JVM does it.

    Leading and inner empty pieces are kept, empty pieces at the end are
    dropped, an empty string gives one empty piece and a string made only of
    delimiters gives none.  ``delimiter`` is one literal character.
    """
    text = _col(text)
    quoted = "\\Q" + delimiter + "\\E"
    stripped = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def utf16_length(text) -> Column:
    """Length in UTF-16 code units: a character outside the Basic
    Multilingual Plane counts two.  (``F.length`` counts code points.)"""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


# Significant digits beyond which the JVM's own double printing can be longer
# than the shortest text that reads back to the same value.
_SAFE_DIGITS = 15


def _shortest_scientific(x: Column) -> Column:
    """Shortest ``d.ddd...e±n`` text of ``x`` that parses back to ``x``."""
    candidates = F.transform(F.sequence(F.lit(0), F.lit(16)),
                             lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x))
    return F.element_at(F.filter(candidates, lambda s: s.cast("double") == x), 1)


def _java_from_scientific(sci: Column) -> Column:
    """Turn ``[-]d.ddde±n`` into the JVM's double text for that value."""
    sign = F.when(sci.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(sci, "^-", "")
    mant = F.regexp_extract(body, "^([0-9.]+)e", 1)
    exp = F.regexp_extract(body, "e([+-][0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, "\\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    lead = F.substring(digits, 1, 1)
    rest = F.substring(digits, 2, 100)
    sci_text = F.concat(lead, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest),
                        F.lit("E"), exp.cast("string"))
    # plain notation for 1e-3 <= |x| < 1e7
    int_part = F.when(exp >= 0, F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0"))
    frac_pos = F.substring(digits, exp + 2, 100)
    plain_pos = F.concat(int_part, F.lit("."), F.when(frac_pos == "", F.lit("0")).otherwise(frac_pos))
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_pos).otherwise(plain_neg)
    return F.concat(sign, F.when((exp >= -3) & (exp < 7), plain).otherwise(sci_text))


def java_double_text(value) -> Column:
    """Text of a double as the JVM prints it, with the shortest digits.

    Shortest digits that read back to the same value, at least one digit after
    the point (``30.0``), E notation below 0.001 and from 10^7 on (``1.0E7``),
    ``NaN``, ``Infinity``, ``-Infinity``.  The JVM's own cast gives exactly this
    in nearly every case; the rare values it prints with extra digits are
    re-derived from the shortest round-tripping scientific form.
    """
    x = _col(value).cast("double")
    native = x.cast("string")
    sig = F.length(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        native, "E.*$", ""), "[^0-9]", ""), "^0+", ""))
    risky = (sig > _SAFE_DIGITS) & ~F.isnan(x) & ~x.isin(float("inf"), float("-inf"))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        risky, _java_from_scientific(_shortest_scientific(x))
    ).otherwise(native)
