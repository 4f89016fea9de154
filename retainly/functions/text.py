"""Column builders for text handling shared by the operators.

Spark's ``trim`` only strips spaces and ``\\s`` is ASCII unless ``(?U)`` is given, so white space
is handled with Unicode-aware patterns here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Removes leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def null_tokens(c: Column) -> Column:
    """Null when the cell text is exactly one of the missing-value tokens, else the text."""
    return F.when(c.isin(config.NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_number(c: Column) -> Column:
    """Double of a plain decimal number (after trimming white space), else null."""
    t = strip_ws(c)
    return F.when(t.rlike(_NUMBER), t.cast("double"))


def is_positive_label(c: Column) -> Column:
    """True when the label text means churned (case-insensitive yes / 1 / true)."""
    return F.lower(c).isin(config.POSITIVE_LABELS)


def is_blank(c: Column) -> Column:
    """True for null or text made only of white space."""
    return c.isNull() | (strip_ws(c) == "")


def round_half_even(c: Column, digits: int) -> Column:
    """Half-even rounding of a double on its decimal digits, like NumPy's ``round``."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def plain_number_text(c: Column) -> Column:
    """Number as text without a trailing '.0' (3, 95.5); other values print in full."""
    t = c.cast("string")
    return F.when(c.isNull(), None).when(
        (c == F.floor(c)) & (F.abs(c) < F.lit(1e15)), c.cast("long").cast("string")
    ).otherwise(t)


def decimal_text(c: Column, digits: int) -> Column:
    """A number with exactly ``digits`` decimals and no grouping separators, correctly rounded
    from the double (``format_number`` with a pattern)."""
    pattern = "0." + "0" * digits if digits else "0"
    return F.call_function("format_number", c, F.lit(pattern))


def percent_text(c: Column) -> Column:
    """A fraction as a one-decimal percent text, correctly rounded ('54.3%')."""
    return F.concat(decimal_text(c * 100, 1), F.lit("%"))
