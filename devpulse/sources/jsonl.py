"""Reading raw collector deliveries (JSONL files) with exact line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.session import stored


def relative_path(path_col, base: str | None):
    """Strip ``base`` (and the slash after it) from a file URI or path."""
    if not base:
        return path_col
    b = base.rstrip("/")
    # file paths arrive as URIs (file:/..., hdfs://.../); accept either spelling.
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + _escape(b.lstrip("/")) + "/"
    return F.regexp_replace(path_col, pattern, "")


def _escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def read_log_files(spark: SparkSession, path: str | list[str], base: str | None = None, glob: str = "*.jsonl") -> DataFrame:
    """Read every line of the JSONL files under ``path`` (one or several), blank lines included.

    Returns ``source_file`` (path relative to ``base`` when given),
    ``line_no`` (1-based within the file), ``arrived_at`` (file modification
    time) and ``line_text``.

    Line numbers are exact without sorting the lines: a file split is read
    by one task in order, so ``monotonically_increasing_id`` is consecutive
    within a split. One small row per split gives its first id and its offset
    within the file. These rows are stored, so Spark knows their size when it
    chooses how to join them to the lines.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(path)
        .select(
            F.col("value").alias("line_text"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    blocks = raw.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    lines = raw.join(stored(blocks, "file-splits"), ["_file", "_block"])
    return lines.select(
        relative_path(F.col("_file"), base).alias("source_file"),
        (F.col("_id") - F.col("_first") + F.col("_offset") + 1).cast("bigint").alias("line_no"),
        F.col("arrived_at").cast("timestamp"),
        "line_text",
    )
