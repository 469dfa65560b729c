"""Employee dimension: cleaning raw directory exports and the type-1 upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import blank_to_null
from devpulse.schema import DIRECTORY_FIELDS

# Precedence of a directory row: later exports win, then later rows of one export.
PRECEDENCE = ["exported_at", "row_no"]


def clean_directory(raw: DataFrame) -> DataFrame:
    """Strip every field, turn empty text into NULL and drop rows without an email.

    Inner white space, case, quotes and Unicode are kept as exported. Rows with
    a repeated email are all kept; :func:`upsert_directory` picks the winner.
    """
    cleaned = raw.select(
        *[blank_to_null(c).alias(c) for c in DIRECTORY_FIELDS],
        "export_file",
        "exported_at",
        "row_no",
    )
    return cleaned.filter(F.col("email").isNotNull())


def upsert_directory(cleaned: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Type-1 upsert: one row per email, the row with the greatest
    (exported_at, row_no) wins, including its NULL fields.

    ``current`` is an earlier result of this function (with its precedence
    columns); applying exports one at a time gives the same dimension as
    applying them together, and re-applying an export changes nothing.

    Implemented as one hash aggregation with ``max_by`` so each email is
    reduced map-side before the shuffle.
    """
    rows = cleaned.select(*DIRECTORY_FIELDS, *PRECEDENCE)
    if current is not None:
        rows = current.select(*DIRECTORY_FIELDS, *PRECEDENCE).unionByName(rows)
    order = F.struct(*[F.col(c) for c in PRECEDENCE])
    payload = F.struct(*[F.col(c) for c in DIRECTORY_FIELDS[1:] + PRECEDENCE])
    best = rows.groupBy("email").agg(F.max_by(payload, order).alias("w"))
    return best.select("email", *[F.col(f"w.{c}").alias(c) for c in DIRECTORY_FIELDS[1:] + PRECEDENCE])


def directory_view(dim: DataFrame) -> DataFrame:
    """The public columns of the dimension."""
    return dim.select(*DIRECTORY_FIELDS)


def current_directory(raw: DataFrame) -> DataFrame:
    """Clean and upsert all exports into the current dimension (public columns)."""
    return directory_view(upsert_directory(clean_directory(raw)))
