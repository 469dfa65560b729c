"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from devpulse.functions.numeric import (
    round_half_away,
    safe_ratio,
    text_to_bigint,
    text_to_double,
    text_to_bool,
    sum0,
)
from devpulse.functions.text import strip_ws, blank_to_null, is_blank
from devpulse.functions.time import iso_text_to_utc, epoch_ms_to_ts
from devpulse.functions.json import parse_object, variant_type, is_integral

__all__ = [
    "round_half_away",
    "safe_ratio",
    "text_to_bigint",
    "text_to_double",
    "text_to_bool",
    "sum0",
    "strip_ws",
    "blank_to_null",
    "is_blank",
    "iso_text_to_utc",
    "epoch_ms_to_ts",
    "parse_object",
    "variant_type",
    "is_integral",
]
