"""Reading HR directory exports (CSV with a header) by column name."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.schema import DIRECTORY_FIELDS

FILE = "_metadata.file_path"


class MissingColumnsError(ValueError):
    pass


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The export files, one for each delivery of the directory, by their first line."""
    lines = spark.read.text(path).select("value", F.col(FILE).alias("file"), F.monotonically_increasing_id().alias("at"))
    out: dict[str, list[str]] = {}
    for file, header in sorted(lines.groupBy("file").agg(F.min_by("value", "at")).collect()):
        out.setdefault(header, []).append(file)
    return out


def _read(spark: SparkSession, path: str, header: str, files: list[str], exported_at: str | None) -> DataFrame:
    names = next(csv.reader([header.removeprefix("﻿")]), [])
    missing = sorted(set(DIRECTORY_FIELDS) - set(names))
    if missing:
        raise MissingColumnsError(f"directory export lacks columns: {', '.join(missing)}")
    columns = ", ".join(f"_c{i} string" for i in range(len(names)))
    raw = spark.read.schema(columns).option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
    return raw.where(F.col(FILE).isin(files)).select(
        *[F.col(f"_c{names.index(c)}").alias(c) for c in DIRECTORY_FIELDS],
        F.col("_metadata.file_name").alias("export_file"),
        (F.lit(exported_at).cast("timestamp") if exported_at else F.col("_metadata.file_modification_time").cast("timestamp")).alias("exported_at"),
        F.row_number().over(Window.partitionBy(FILE).orderBy(F.monotonically_increasing_id())).cast("bigint").alias("row_no"),
    )


def read_directory_csv(spark: SparkSession, path: str, exported_at: str | None = None) -> DataFrame:
    """Read directory exports as raw strings, binding each file's columns by its own header.

    Extra columns are ignored; missing ones raise :class:`MissingColumnsError`
    naming them in sorted order. Quoted fields may hold commas, quotes and line
    breaks. ``export_file`` is the file name, ``exported_at`` the given time or
    else the file modification time, and ``row_no`` the 1-based data row within
    the file. Files with equal headers are read together.
    """
    parts = [_read(spark, path, header, files, exported_at) for header, files in _files_by_header(spark, path).items()]
    if not parts:
        raise MissingColumnsError(f"no directory export with a header at {path}")
    return reduce(DataFrame.unionByName, parts)
