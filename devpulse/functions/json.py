"""JSON helpers built on Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_type(v) -> Column:
    """Top-level type name of a variant: OBJECT, ARRAY, STRING, BIGINT, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(_col(v)), r"^([A-Z]+)", 1)


def parse_object(text) -> Column:
    """Parse text as JSON and keep it only when it is one JSON object.

    ``try_parse_json`` stops after the first complete value, so text with
    trailing content after the closing brace is rejected by the end check.
    """
    t = _col(text)
    v = F.try_parse_json(t)
    return F.when((variant_type(v) == "OBJECT") & F.regexp_replace(t, r"\s+$", "").endswith("}"), v)


def is_integral(v) -> Column:
    """True when a variant holds a JSON integer (not a float or decimal)."""
    return variant_type(v) == "BIGINT"
