"""Timestamp parsing expressions. The session time zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 calendar date, optional time (hours, minutes, seconds, fraction) and
# an optional offset: Z, +hh:mm, +hhmm or +hh.
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_text_to_utc(c) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; no offset means UTC; else NULL.

    The pattern guard rejects forms Spark's cast accepts but ISO does not
    (``2025``, ``2025-1-3``, a bare time).
    """
    s = _col(c)
    stripped_matches = s.rlike(r"^\s*" + ISO_TIMESTAMP[1:-1] + r"\s*$")
    # The cast ignores white space around the text, and wants a point and a capital Z.
    return F.when(stripped_matches, F.translate(s, ",z", ".Z").try_cast("timestamp"))


def epoch_ms_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp, NULL outside years 1-9999."""
    ms = _col(c)
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))
