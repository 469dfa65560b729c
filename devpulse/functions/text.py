"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks and other \s characters.
_EDGE_WS = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (``trim`` alone keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def blank_to_null(c) -> Column:
    """Strip the value and turn an empty result into NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank(c) -> Column:
    """True when the text is empty or white space only."""
    return _col(c).rlike(r"^\s*$")
