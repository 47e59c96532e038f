"""Numeric expressions: whole-number parsing, half-even rounding and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from letralake.functions.text import strip


def whole_number(col: Column | str) -> Column:
    """Read text as a nullable whole number.

    The value is stripped of Unicode whitespace and read as a decimal number;
    '3' and '3.0' give 3, while '3.5', 'x', '3d', '' and null give null.  Numeric
    input is accepted too, so the same rule serves codes stored as numbers.
    """
    c = F.col(col) if isinstance(col, str) else col
    given = c.cast("string")
    text = strip(given)
    # Casts alone would take Java notations such as '3d' too, and round away small fractions.  Each use of `text`
    # repeats its code, and the JVM leaves long methods uncompiled, so it is used as little as possible.
    plain = text.rlike(r"^[+-]?([0-9]+\.?0*|\.0+|(0+\.?0*|\.0+)[eE][+-]?[0-9]+)$")
    # With an exponent, it has to make up for the decimals, or leave only zeros behind the point.
    exponent = F.regexp_extract(text, r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)[eE]([+-]?[0-9]+)$", 1).try_cast("int")
    decimals = F.length(F.regexp_extract(text, r"\.([0-9]*[1-9])", 1))
    zeros = F.length(F.regexp_extract(text, r"^[+-]?[0-9]*[1-9](0*)\.?0*[eE]", 1))
    value = text.try_cast("decimal(38,0)").try_cast("bigint")
    # Nearly all codes are bare digits, which need no stripping.
    digits = given.rlike(r"^[0-9]{1,18}\z")
    return F.when(digits, given.try_cast("bigint")).when(plain | (exponent >= decimals - zeros), value)


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round a double to `places` decimals, halves to even, on the scaled value.

    Scaling by 10**places and applying rint() reproduces how a pandas Series
    is rounded; Spark's round() and bround() on decimals differ on ties.
    """
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percentage(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """numerator / denominator * 100 rounded half to even; null on a zero denominator."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    ratio = F.try_divide(n.cast("double"), F.when(d != 0, d.cast("double")))
    return round_half_even(ratio * F.lit(100.0), places)


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating NaN into null, leaving other values alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def at_or_above(score: Column | str, cutoff: float) -> Column:
    """1 when the score reaches the cutoff, 0 below it, null for a null or NaN score."""
    s = nan_to_null(score)
    return F.when(s.isNotNull(), (s >= F.lit(float(cutoff))).cast("bigint"))
