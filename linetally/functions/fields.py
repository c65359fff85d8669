"""Field splitting and strict number parsing for delimited text lines.

Record feeds are split the way ``java.lang.String.split`` splits: the
separator is a regular expression and trailing empty fields are not counted,
so ``2<TAB>Lima<TAB>`` has two fields.  Numbers are strict: an optional sign
and ASCII digits that fit a signed 64-bit integer.  Everything here is a
native Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by a Java-style trim: every code point up to U+0020.
CONTROL_CLASS = r"[\x00-\x20]"
# An optional sign followed by ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A finite decimal: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.  NaN, Infinity, "1,5" and "9.5.1" fail.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Whitespace that separates score fields: space, tab, LF, CR, form feed, VT.
WHITESPACE_FIELD = r"[^ \t\n\r\f\x0B]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs included)."""
    return F.regexp_replace(_col(c), rf"^{CONTROL_CLASS}+|{CONTROL_CLASS}+\z", "")


def is_blank(c: Column | str) -> Column:
    """True for values made only of characters up to U+0020 (or empty)."""
    return _col(c).rlike(rf"^{CONTROL_CLASS}*\z")


def java_split(c: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty fields.

    A value made only of separators has no fields; the empty string has one
    empty field, as in Java.  Null stays null.
    """
    col = _col(c)
    sep_re = re.escape(sep)
    stripped = F.regexp_replace(col, rf"(?:{sep_re})+\z", "")
    return (
        F.when(col.isNull(), F.lit(None).cast(T.ArrayType(T.StringType())))
        .when((stripped == "") & (col != ""), F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(stripped, sep_re, -1))
    )


def whitespace_fields(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR, FF and VT."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_FIELD), 0)


def parse_long(c: Column | str) -> Column:
    """Strict 64-bit integer: optional sign and ASCII digits, else null."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(T.LongType()))


def parse_decimal(c: Column | str) -> Column:
    """Finite decimal number as double, else null (overflow to infinity too)."""
    col = _col(c)
    v = col.try_cast(T.DoubleType())
    return F.when(col.rlike(DECIMAL_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)
