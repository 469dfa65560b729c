"""Numeric coercion, rounding and ratio expressions.

Texts are tested by a pattern first. The casts ignore white space around a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and decimal digits, surrounded by optional white space.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Decimal number text with an optional exponent, e.g. "0.25", "-3.", ".5", "1e3".
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# "true" or "false" in any case.
BOOLEAN_TEXT = r"(?i)^\s*(true|false)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals, judged by its
    shortest decimal form, so 0.145 becomes 0.15."""
    return F.round(_col(c).cast("double"), places)


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double when ``den > 0``, else NULL."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def sum0(c) -> Column:
    """SUM that yields 0 instead of NULL when nothing contributes."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def text_to_bigint(c) -> Column:
    """Sign and digits amid white space become a bigint; anything else NULL.

    ``" 12 "`` is 12; ``"12.0"``, ``"1e3"``, ``""`` and out-of-range text are NULL.
    """
    s = _col(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def text_to_double(c) -> Column:
    """Decimal number text (exponent allowed) becomes a double; NaN and words are NULL."""
    s = _col(c)
    return F.when(s.rlike(NUMBER_TEXT), s.try_cast("double"))


def text_to_bool(c) -> Column:
    """``true``/``false`` in any case, trimmed, become a boolean; anything else NULL."""
    s = _col(c)
    return F.when(s.rlike(BOOLEAN_TEXT), s.try_cast("boolean"))
